"""Hard negatives: for pairs of an anchor and a similar item of its label, similar items of others.

Every row is scored against every anchor, in blocks.  A task keeps of its rows only those that
can still count: its best positives, and, once the positives of all rows are known, its first
negatives within each positive's window of scores.  These meet in one shuffle with a secondary
sort: rows are dealt by anchor and sorted by (anchor, falling score, id).  A pass over the sorted
rows opens a window at each positive and gives out the negatives that follow, so no more than the
open windows of one anchor are in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphshard.llm.batches import stored
from graphshard.plans.workspace import new_folder

#: Rows that a task scores at once, and scores that it holds at once.
_ROWS = 1 << 16
_SCORES = 1 << 21
_NONE = np.iinfo(np.int64).min

_SCORED = "anchor_id long, score long, negative boolean, item_id long"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class _Items:
    """Rows of a table as arrays, in the order of their ids; vectors are filled up with zeros."""

    def __init__(self, table: pa.Table, width: int | None = None) -> None:
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        lists = table["embedding"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.width = int(sizes.max(initial=0)) if width is None else width
        row, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.vectors = np.zeros((len(sizes), self.width), np.int64)
        fits = at < self.width
        self.vectors[row[fits], at[fits]] = lists.flatten().to_numpy(zero_copy_only=False)[fits]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of both, as far as they fit 64 bits."""
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2.0 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def first_by_score(scores: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Which ``n`` allowed columns of each row have the highest scores; of equals the first."""
    scores = np.where(allowed, scores, _NONE)
    at = max(scores.shape[1] - n, 0)
    limit = np.partition(scores, at, axis=1)[:, at, None]
    above, level = scores > limit, (scores == limit) & allowed
    return above | level & (np.cumsum(level, axis=1) <= n - above.sum(axis=1, keepdims=True))


def _scan(rows: DataFrame, anchors: _Items, choose: Callable[[np.ndarray, _Items, slice], np.ndarray], negative: bool) -> DataFrame:
    """The rows that ``choose`` picks from each block of scores of anchors and rows."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)  # one block of anchors

    def score(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        items = _Items(pa.Table.from_batches(batches), anchors.width)
        step = max(_SCORES // len(items.ids), 1)
        for start in range(0, len(anchors.ids), step):
            part = slice(start, start + step)
            scores = inner_products(anchors.vectors[part], items.vectors)
            a, b = np.nonzero(choose(scores, items, part))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[part][a]), pa.array(scores[a, b]), pa.array(np.full(len(a), negative)), pa.array(items.ids[b])],
                                             names=["anchor_id", "score", "negative", "item_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= _ROWS:
                yield from score(waiting)
                waiting, n = [], 0
        if n:
            yield from score(waiting)

    return rows.mapInArrow(run, _SCORED)


def _emit(negatives: int, least: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over rows sorted by anchor and falling score that gives out each window's negatives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, item in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([item, score, 0])
                    continue
                for window in windows:
                    positive, best, given = window
                    if given < negatives and least * best <= 100 * score <= most * best:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, item, best, score))
                windows = [w for w in windows if w[2] < negatives and least * w[1] <= 100 * score]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)
    return run


def mine_hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        block: int = 1 << 14) -> DataFrame:
    """Negatives for each anchor and each of its ``positives`` best items of the same label.

    ``items`` has ``vec_id`` (long), ``label`` and ``embedding`` (whole numbers; other columns are
    ignored).  An item's score is its inner product with the anchor; higher ones come first, then
    smaller ids.  A positive gets the first ``negatives`` items of other labels that score
    ``least`` to ``most`` percent of what it scores, numbered by ``rank``.  A positive with a
    score below zero has no such items.

    Items without an id, label or vector, or with a missing component, take no part; a shorter
    vector counts as filled up with zeros.  Rows that repeat an id are different items of one id,
    but one anchor (its smallest row), and no anchor is its own positive.  Anchors are worked on in
    blocks of about ``block``, each with a pass over all items.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull()), F.lit(False))
    items = items.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                       F.col("embedding").cast("array<long>").alias("embedding"), is_anchor.alias("anchor"))
    anchors = stored(items.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    items, path = items.drop("anchor"), new_folder(items.sparkSession, "hard-negatives")
    blocks = -(-anchors.count() // block)
    for k in range(blocks):
        _mine(items, _Items(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()), positives, negatives, least, most).write.mode("append").parquet(path)
    return items.sparkSession.read.schema(_MINED).parquet(path) if blocks else items.sparkSession.createDataFrame([], _MINED)


def _mine(items: DataFrame, anchors: _Items, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    same = lambda rows, part: anchors.labels[part, None] == rows.labels
    close = _scan(items, anchors, lambda scores, rows, part: first_by_score(scores, same(rows, part) & (anchors.ids[part, None] != rows.ids), positives), False)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "item_id")
    best = stored(close.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    found = best.toArrow()  # as many rows as there are positives of one block of anchors
    by_id = np.argsort(anchors.ids)
    goals = np.full((len(anchors.ids), positives), -1)
    goals[by_id[np.searchsorted(anchors.ids[by_id], found["anchor_id"].to_numpy())], found["place"].to_numpy() - 1] = found["score"].to_numpy()

    def in_windows(scores: np.ndarray, rows: _Items, part: slice) -> np.ndarray:
        other, out = ~same(rows, part), np.zeros(scores.shape, bool)
        for goal in goals[part].T[:, :, None]:
            out |= first_by_score(scores, other & (least * goal <= 100 * scores) & (100 * scores <= most * goal), negatives)
        return out

    near = _scan(items, anchors, in_windows, True)
    # Of equal scores positives come first, so that a window is open before any row that falls into it.
    ordered = best.drop("place").union(near).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "item_id")
    return ordered.mapInArrow(_emit(negatives, least, most), _MINED)


def whole_components(embedding: Column | str, scale: int = 256) -> Column:
    """A vector's components times ``scale``, rounded down; null if one is missing or not finite."""
    vector = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x * scale).cast("long")))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    The labels of every seventh are moved on by one, to mine with labels that vectors contradict.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.select("vec_id", label.alias("label"), whole_components("embedding").alias("embedding")), F.col("vec_id") % 100 == 0)
