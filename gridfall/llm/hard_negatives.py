"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Nearness is the inner product of whole-number vectors. All rows are indexed by a tree of split
points (:mod:`hyperplane_tree`), fitted on a sample of bounded size. What a search still looks
for lies in a window of inner products, which is a ring of distances around the anchor. Leaves
that the tree's distance ranges keep out of the ring are skipped, all others are compared in
full, so results are exact. The ring narrows while a task finds better rows.

Anchors pass in blocks of bounded size, each against all rows in place; rows are never copied
for them. Vectors without much structure fill every ring, and then few leaves can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfall.llm.hyperplane_tree import HyperplaneTree
from gridfall.llm.runtime import map_arrow, stored
from gridfall.llm.vector_codes import finite, whole_numbers

_NONE = np.iinfo(np.int64).min


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class RingSearch:
    """For each anchor and window, the best rows of one task.

    ``low`` and ``high`` (anchor, window) hold the inner products that count. Rows of the
    anchor's label are wanted if ``same`` is set, those of other labels if not.
    """

    def __init__(self, tree: HyperplaneTree, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, found: int):
        self.tree, self.low, self.high, self.same, self.found = tree, low, high, same, found
        self.ids, self.labels, self.vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["numbers"])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = self.low.shape[1]
        scores = np.full((windows, len(self.ids), self.found), _NONE)
        partners = np.full(scores.shape, np.iinfo(np.int64).max)
        near, far, shortest, longest = self.tree.distances_to_leaves(self.vectors.astype(np.float64))
        squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        for batch in batches:
            leaves, vectors = batch["leaf"].to_numpy(), _matrix(batch["numbers"])
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            for leaf in np.unique(leaves):
                # Rows as good as the last found one may still win by their id.
                least = np.maximum(self.low, scores[:, :, -1].T).min(axis=1).astype(np.float64)
                outer = np.sqrt(np.maximum(squares + longest[leaf] ** 2 - 2 * least, 0))
                inner = np.sqrt(np.maximum(squares + shortest[leaf] ** 2 - 2 * self.high.max(axis=1).astype(np.float64), 0))
                asking = np.flatnonzero((near[:, leaf] <= outer * 1.000001 + 0.01) & (far[:, leaf] >= inner * 0.999999 - 0.01))
                rows = np.flatnonzero(leaves == leaf)
                rows = rows[np.argsort(ids[rows])]
                if len(asking):
                    self._compare(asking, vectors[rows], ids[rows], labels[rows], scores, partners)
        window, anchor, nth = np.nonzero(scores != _NONE)
        columns = [self.ids[anchor], window.astype(np.int32), partners[window, anchor, nth], scores[window, anchor, nth]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "partner_id", "score"])

    def _compare(self, asking: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, partners: np.ndarray) -> None:
        product = products(self.vectors[asking], vectors)
        wanted = (self.labels[asking, None] == labels) == self.same
        if self.same:
            wanted &= self.ids[asking, None] != ids
        product[~wanted] = _NONE
        each = np.arange(len(asking))
        for w in range(len(scores)):
            left = np.where((product >= self.low[asking, w, None]) & (product <= self.high[asking, w, None]), product, _NONE)
            best, who = [scores[w, asking]], [partners[w, asking]]
            for _ in range(min(self.found, len(ids))):
                at = left.argmax(axis=1)  # of equal products the smallest id, as ids ascend
                top = left[each, at]
                if top.max() == _NONE:
                    break
                best.append(top[:, None])
                who.append(np.where(top == _NONE, np.iinfo(np.int64).max, ids[at])[:, None])
                left[each, at] = _NONE
            best, who = np.concatenate(best, axis=1), np.concatenate(who, axis=1)
            order = np.lexsort((who, -(best + 1)), axis=1)[:, : self.found]
            scores[w, asking], partners[w, asking] = np.take_along_axis(best, order, axis=1), np.take_along_axis(who, order, axis=1)


def _indexed(vectors: DataFrame, scale: int, leaf_rows: int, sample_rows: int, task_rows: int) -> tuple[DataFrame, HyperplaneTree] | None:
    """All rows with their leaf, and the tree with ranges that hold them all."""
    named = F.struct(F.xxhash64("label").alias("label"), whole_numbers("embedding", scale).alias("numbers"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding") & (F.size("embedding") > 0))
    rows = stored(usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(named).alias("x")).select("vec_id", "x.*"), "labelled-vectors")
    length = rows.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return None
    rows, count = rows.where(F.size("numbers") == length.length), length["count"]
    share = min(1.0, sample_rows / count)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("numbers").toArrow()["numbers"]
    if not len(sample):
        sample = rows.limit(1).select("numbers").toArrow()["numbers"]
    tree = HyperplaneTree(_matrix(sample), leaf_rows / count)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(_matrix(batch["numbers"]).astype(np.float64)) if len(batch) else [], pa.int64()))

    schema = "vec_id bigint, label bigint, numbers array<int>, leaf bigint"
    placed = stored(map_arrow(rows, place, schema), "vectors-in-leaves")
    # Large leaves are shared out, so that tasks hold about equally many rows.
    sizes = placed.groupBy(F.col("leaf").alias("name")).agg(F.ceil(F.count("*") / task_rows).alias("parts"))
    dealt = placed.join(F.broadcast(sizes), F.col("leaf") == F.col("name"))  # one row a leaf, and the sample bounds those
    tasks = -(-count // task_rows)
    indexed = stored(dealt.repartition(tasks, "leaf", F.pmod(F.xxhash64("vec_id"), "parts")).select(placed.columns).sortWithinPartitions("leaf"), "indexed-vectors")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.measure(_matrix(batch["numbers"]).astype(np.float64))
        flat = [np.concatenate([a.ravel(), b.ravel()]) for a, b in ((tree.nearest, tree.shortest), (tree.farthest, tree.longest))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat[0]))), *map(pa.array, flat)], ["slot", "low", "high"])

    found = map_arrow(indexed.select("numbers"), ranges, "slot bigint, low double, high double").groupBy("slot").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("slot").toArrow()
    inner = tree.nearest.size
    for name, across, lengths in (("low", "nearest", "shortest"), ("high", "farthest", "longest")):
        flat = found[name].to_numpy()
        setattr(tree, across, flat[:inner].reshape(tree.nearest.shape))
        setattr(tree, lengths, flat[inner:].reshape(tree.shortest.shape))
    return indexed, tree


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows of each anchor and window over all tasks."""
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "partner_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
    block_anchors: int = 4000, leaf_rows: int = 2000, sample_rows: int = 20_000, task_rows: int = 10_000,
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors by vec_id.
    Components become ``floor(scale * x)`` and scores are inner products. The ``positives``
    other rows of the anchor's label with the highest scores are its positives. For each, the
    ``negatives`` best rows of other labels count whose scores lie between ``least_percent``
    and ``most_percent`` of the positive's. Ties go to the smaller vec_id. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id or label take no part, nor do vectors that are null, empty, of another length
    than most, or hold null, infinite, NaN or huge components. Rows that share a vec_id count
    as one. About ``sample_rows`` rows fit the tree.
    """
    spark = vectors.sparkSession
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    index = _indexed(vectors, scale, leaf_rows, sample_rows, task_rows)
    if index is None:
        return spark.createDataFrame([], schema)
    rows, tree = index
    anchors = stored(rows.where(is_anchor).select("vec_id", "label", "numbers"), "anchors")
    blocks = -(-anchors.count() // block_anchors)

    def search(block: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(RingSearch(tree, block, low, high, same, count))
        return _best(map_arrow(rows, lambda batches: shared.value(batches), "anchor_id bigint, window int, partner_id bigint, score bigint"), count)

    parts = []
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not len(block):
            continue
        open_ = np.zeros((len(block), 1), dtype=np.int64)
        nearest = stored(search(block, open_ + _NONE + 1, open_ - (_NONE + 1), True, positives).select("anchor_id", F.col("rank").alias("nth"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        low, high = np.ones((len(block), positives), dtype=np.int64), np.zeros((len(block), positives), dtype=np.int64)  # nothing, where there is no positive
        known = nearest.toArrow()
        row = np.argsort(block["vec_id"].to_numpy())[np.searchsorted(np.sort(block["vec_id"].to_numpy()), known["anchor_id"].to_numpy())]
        nth, score = known["nth"].to_numpy() - 1, known["positive_score"].to_numpy()
        low[row, nth], high[row, nth] = -(-least_percent * score // 100), most_percent * score // 100
        found = search(block, low, high, False, negatives).select("anchor_id", (F.col("window") + 1).alias("nth"), "rank", F.col("partner_id").alias("negative_id"), F.col("score").alias("negative_score"))
        parts.append(stored(found.join(nearest, ["anchor_id", "nth"]).select(*[c.split()[0] for c in schema.split(", ")]), "negatives"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
