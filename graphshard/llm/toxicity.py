"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Texts without a label may be toxic too, so they can't serve as clean examples.  The classifier is
fitted to an estimate of its risk that corrects for this by the share of toxic texts (the class
prior): the risk of calling a text toxic is that over all unlabelled texts less the part that
toxic ones have in it.  Where fitting drives this difference below zero, which no true risk can
be, it steps back instead.

Words and word beginnings are the features, as insults are inflected and compounded.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.batches import add_columns, lists, rows_of, text_key
from graphshard.llm.words import LETTERS_AND_DIGITS, Words, mix, run_hashes

#: Features are hashed into so many slots.
SLOTS = 1 << 18
#: Lengths of word beginnings, in bytes.
BEGINNINGS = (4, 6, 8)
#: Smoothing of a feature's share of texts, and the least log ratio of shares that counts.
_SMOOTHING = 0.02
_LEAST_RATIO = 0.3

_FEATURES = T.StructType([T.StructField("slots", T.ArrayType(T.IntegerType())), T.StructField("amounts", T.ArrayType(T.FloatType()))])


class Classifier(NamedTuple):
    """A weight for each slot, and the bias."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, slot and amount of each feature of each text; only ``used`` slots, if given.

    The amount grows with the feature's share of the words, more slowly for larger shares.
    """
    words = Words(texts, LETTERS_AND_DIGITS)
    values, owners = words.data.astype(np.uint64) + np.uint64(1), words.owners()
    found = []
    for length in (*BEGINNINGS, None):
        ends = words.ends if length is None else np.minimum(words.starts + length, words.ends)
        slots = (mix(run_hashes(values, words.starts, ends) + np.uint64(length or 0)) % np.uint64(SLOTS)).astype(np.int64)
        keys = owners * SLOTS + slots
        found.append(keys if used is None else keys[used[slots]])
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    owner = keys // SLOTS
    return owner, keys % SLOTS, np.log1p(200 * counts / np.maximum(words.counts[owner], 50))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: tuple[np.ndarray, np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray, np.ndarray],
        prior: float, steps: int = 150, rate: float = 0.05) -> Classifier:
    """Fit a classifier by Adam to the features of both kinds of texts (text, slot, amount).

    The features are scaled by how much more common they are among toxic texts.
    """
    n = [int(owner.max(initial=-1)) + 1 for owner, *_ in (toxic, unlabelled)]
    seen = [np.bincount(slots, minlength=SLOTS) for _, slots, _ in (toxic, unlabelled)]
    ratio = np.log((seen[0] / max(n[0], 1) + _SMOOTHING) / (seen[1] / max(n[1], 1) + _SMOOTHING))
    ratio[(np.abs(ratio) < _LEAST_RATIO) | ((ratio > 0) & (seen[0] < 2))] = 0
    used = np.flatnonzero(ratio)
    place = np.cumsum(ratio != 0) - 1
    (own_t, at_t, x_t), (own_u, at_u, x_u) = [(o[ratio[s] != 0], place[s[ratio[s] != 0]], (a * ratio[s])[ratio[s] != 0]) for o, s, a in (toxic, unlabelled)]

    weights = np.append(np.full(len(used), 0.3), np.log(prior / (1 - prior)) - 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z_t = np.bincount(own_t, x_t * weights[at_t], n[0]) + weights[-1]
        z_u = np.bincount(own_u, x_u * weights[at_u], n[1]) + weights[-1]
        clean_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_t).mean()
        if clean_risk >= 0:
            g_t, g_u = np.full(n[0], -prior / n[0]), _sigmoid(z_u) / n[1]
        else:
            g_t, g_u = prior * _sigmoid(z_t) / n[0], -_sigmoid(z_u) / n[1]
        gradient = np.bincount(at_t, x_t * g_t[own_t], len(used)) + np.bincount(at_u, x_u * g_u[own_u], len(used)) + 1e-4 * weights[:-1]
        gradient = np.append(gradient, g_t.sum() + g_u.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient * gradient - square)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    out = np.zeros(SLOTS, np.float32)
    out[used] = ratio[used] * weights[:-1]
    return Classifier(out, float(weights[-1]))


def _sampled(texts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of ``most`` different texts, chosen by hash (all, if there are fewer)."""
    keyed = texts.where("text IS NOT NULL").select("text", text_key().alias("key"))
    chosen = F.broadcast(keyed.select("key").distinct().orderBy("key").limit(most))
    rows = keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        owner, slots, amounts = features(batch.column("text"))
        counts = np.bincount(owner, minlength=batch.num_rows)
        return [lists(pa.array(slots.astype(np.int32)), counts), lists(pa.array(amounts.astype(np.float32)), counts)]

    found = add_columns(rows, _FEATURES, compute, drop=("text",)).toArrow().sort_by("key").combine_chunks()
    slots = found["slots"].combine_chunks()
    owner = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy(zero_copy_only=False))
    return owner, slots.flatten().to_numpy().astype(np.int64), found["amounts"].combine_chunks().flatten().to_numpy().astype(float)


def learn_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, toxic_texts: int = 3000, unlabelled_texts: int = 6000) -> Classifier | None:
    """Learn from confirmed toxic texts and unlabelled ones (column ``text``).

    ``prior`` is the share of toxic texts among the unlabelled.  At most ``toxic_texts`` and
    ``unlabelled_texts`` different texts are used.  Without texts of both kinds there is no
    classifier.
    """
    samples = _sampled(toxic, toxic_texts), _sampled(unlabelled, unlabelled_texts)
    if not all(len(owner) for owner, *_ in samples):
        return None
    return fit(*samples, prior=min(max(prior, 0.001), 0.999))


def score_toxicity(docs: DataFrame, classifier: Classifier | None, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic is likelier) and ``predicted`` (1 from ``threshold`` on).

    The whole ``text`` counts.  A missing or empty text has the score of one without known words;
    without a classifier all scores are 0.  The new columns replace input columns of their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # weights: fixed in size

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if shared.value is None:
            score = np.zeros(batch.num_rows)
        else:
            weights, bias = shared.value
            owner, slots, amounts = features(batch.column("text"), weights != 0)
            score = _sigmoid(np.bincount(owner, amounts * weights[slots], batch.num_rows) + bias)
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return add_columns(docs, T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]), compute)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the documents and their labels.

    The third whose ``doc_id``, hashed as text, leaves 1 is held out to measure accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out & F.col("toxic").isNotNull())
    toxic = rows_of(docs, labels.where("toxic = 1").select("doc_id").distinct(), ["doc_id"])
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    classifier = learn_toxicity(toxic, docs.where(~held_out), prior)
    return score_toxicity(docs.withColumn("held_out", held_out), classifier).drop("text")
