"""Language identification by a small convolutional network over bytes.

Filters of several widths run over the embedded bytes of fixed-length windows; the strongest
response of each filter feeds a softmax.  The network is trained here, in NumPy, on a bounded
sample of labelled texts.  A text's language is the one its windows, weighted by length, favour.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.llm.batches import add_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
_FILTERS = 16
_EMBEDDING = 8
_AT_ONCE = 128
#: Characters of a labelled text that go into training.
_EXCERPT = 1024


class Network(NamedTuple):
    """Weights; filters of all widths are padded to the widest and stand side by side."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 in rows of ``WINDOW`` bytes, padded with 0; each row's text and length."""
    rows, owners, sizes = [], [], []
    for owner, text in enumerate(pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()):
        raw = text.encode()
        n = -(-len(raw) // WINDOW)
        rows.append(raw.ljust(n * WINDOW, b"\0"))
        owners.append(np.full(n, owner))
        sizes.append(np.minimum(len(raw) - WINDOW * np.arange(n), WINDOW))
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WINDOW), np.concatenate(owners), np.concatenate(sizes)


def _neighbours(net: Network, windows: np.ndarray) -> np.ndarray:
    """For each byte the embeddings of it and the next ones, one row each."""
    widest = max(WIDTHS)
    vectors = np.zeros((len(windows), WINDOW + widest - 1, _EMBEDDING), np.float32)
    vectors[:, :WINDOW] = net.embedding[windows]
    view = np.lib.stride_tricks.sliding_window_view(vectors.reshape(len(windows), -1), widest * _EMBEDDING, axis=1)[:, ::_EMBEDDING]
    return view.reshape(-1, widest * _EMBEDDING)


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def predict(net: Network, windows: np.ndarray) -> np.ndarray:
    """The probability of each language for each window."""
    out = np.empty((len(windows), len(net.languages)), np.float32)
    for at in range(0, len(windows), _AT_ONCE):
        part = windows[at:at + _AT_ONCE]
        responses = (_neighbours(net, part) @ net.filters).reshape(len(part), WINDOW, -1).max(axis=1)
        out[at:at + _AT_ONCE] = _softmax(np.maximum(responses + net.filter_bias, 0) @ net.output + net.output_bias)
    return out


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit a network by Adam; the same windows always give the same network."""
    random, widest = np.random.default_rng(7), max(WIDTHS)
    draw = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
    mask = np.zeros((widest * _EMBEDDING, len(WIDTHS) * _FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[:width * _EMBEDDING, i * _FILTERS:(i + 1) * _FILTERS] = 1
    weights = [draw(256, _EMBEDDING), draw(*mask.shape) * mask, np.zeros(mask.shape[1], np.float32),
               draw(mask.shape[1], len(languages)), np.zeros(len(languages), np.float32)]
    weights[0][0] = 0
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            x, y = windows[order[at:at + batch]], labels[order[at:at + batch]]
            net, rows = Network(languages, *weights), np.arange(len(x))
            near = _neighbours(net, x)
            responses = (near @ net.filters).reshape(len(x), WINDOW, -1)
            best = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0] + net.filter_bias, 0)
            error = _softmax(pooled @ net.output + net.output_bias)
            error[rows, y] -= 1
            error /= len(x)
            back = (error @ net.output.T) * (pooled > 0)
            chosen = near.reshape(len(x), WINDOW, -1)[rows[:, None], best]
            to_bytes = (back[:, :, None] * net.filters.T).reshape(len(x), -1, widest, _EMBEDDING)
            places = best[:, :, None] + np.arange(widest)
            seen = np.pad(x, ((0, 0), (0, widest - 1)))[rows[:, None, None], places]
            embedding = np.zeros_like(net.embedding)
            np.add.at(embedding, seen.ravel(), to_bytes.reshape(-1, _EMBEDDING))
            embedding[0] = 0
            gradients = [embedding, np.einsum("nfi,nf->if", chosen, back) * mask, back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, *weights)


def learn_languages(labelled: DataFrame, per_language: int = 400) -> Network | None:
    """Train on about ``per_language`` texts of each language, chosen by a hash of their text.

    ``labelled`` has ``text`` and ``lang``; rows without either are left out.  Of each chosen
    text one excerpt is used.  Without labelled texts there is no network.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND text != ''")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    drawn = F.lit(False)
    for lang, n in counts.items():
        drawn = drawn | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(n)) < per_language))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - _EXCERPT, F.lit(1))).cast("int") + 1
    rows = labelled.where(drawn).select(F.substring("text", start, F.lit(_EXCERPT)).alias("text"), "lang").orderBy("lang", "text").collect()
    languages = sorted(counts)
    windows, owner, sizes = text_windows(pa.array([r["text"] for r in rows], pa.string()))
    labels = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    return train(windows, labels[owner], languages)


def identify_languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, its probability) for the whole ``text``.

    A text that is missing or has no letter is ``und`` with a score of 0, and so is every text
    if there is no network.  The new columns replace input columns of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)  # weights: fixed in size

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, net = batch.column("text"), shared.value
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if net is None or not known.any():
            return [pa.array(["und"] * len(texts)), pa.array(np.zeros(len(texts)))]
        windows, owner, sizes = text_windows(texts)
        total = np.zeros((len(texts), len(net.languages)))
        np.add.at(total, owner, predict(net, windows) * sizes[:, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        named = np.where(known, np.array(net.languages, object)[total.argmax(axis=1)], "und")
        return [pa.array(named, pa.string()), pa.array(np.where(known, np.minimum(total.max(axis=1), 1.0), 0.0))]

    return add_columns(docs, T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]), compute)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a network that learns from two thirds of the labelled ones.

    The third whose ``doc_id``, hashed as text, leaves 1 is held out to measure accuracy.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    net = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")
