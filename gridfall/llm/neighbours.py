"""Nearest neighbours through shifted Hilbert curves.

Each curve orders the vectors by their place on a Hilbert curve through a few random
directions, with its own rotation and shift. Vectors near each other mostly lie near each
other on one curve or another. Each curve is cut into key ranges; a query looks into its
own range and the two beside it on every curve, and what it finds is ranked by exact
distance.

A window is a fixed share of the vectors. Embeddings without much structure need that:
on such data the search reads a good part of all vectors for each query, only never all.

Null, empty and zero vectors and those with null, NaN or infinite components take no
part, nor do vectors of another length than most. Equal vectors count as one while
searching, and each of them can be found. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.llm.hilbert import hilbert_keys
from gridfall.llm.runtime import map_arrow, stored, table
from gridfall.session import ship_package

_AXES, _LEVELS = 6, 5


class Curves:
    """Rotations, shifts and key ranges, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, curves: int, ranges: int, least: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        axes = min(_AXES, sample.shape[1])
        self.turns = [np.linalg.qr(rng.normal(size=(sample.shape[1], axes)))[0] for _ in range(curves)]
        self.shifts = rng.uniform(0, 0.5, (curves, axes))
        self.centre = sample.mean(axis=0)
        self.spread = [np.maximum((sample - self.centre).dot(t).std(axis=0), 1e-12) for t in self.turns]
        cuts = np.linspace(0, 1, max(1, min(ranges, len(sample) // least)) + 1)[1:-1]
        keys = [self.keys(sample, c) for c in range(curves)]
        self.cuts = [np.unique(np.quantile(k, cuts, method="lower")) for k in keys]
        self.share = [np.bincount(np.searchsorted(c, k, side="right"), minlength=len(c) + 1) / len(sample) for c, k in zip(self.cuts, keys)]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        where = (vectors - self.centre).dot(self.turns[curve]) / self.spread[curve]
        even = 0.5 / (1 + np.exp(-1.702 * np.clip(where, -30, 30))) + self.shifts[curve]
        return hilbert_keys((even * (1 << _LEVELS)).astype(np.int64).clip(0, (1 << _LEVELS) - 1), _LEVELS)

    def ranges(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve), side="right")


def usable(vector: str) -> Column:
    """Whether an array column holds a finite vector other than zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rank(found: int):
    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        """The ``found`` nearest distinct vectors of each query within one cell."""
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "ids": pd.Series(dtype=object), "score": pd.Series(dtype="float64")})
        points, first = np.stack(vectors["embedding"]).astype(np.float64), vectors["ids"].str[0].to_numpy()
        parts = []
        for query, place in zip(queries["query"], queries["embedding"]):
            gaps = points - np.asarray(place, dtype=np.float64)
            score = np.sqrt((gaps * gaps).sum(axis=1))
            near = np.flatnonzero(score <= np.partition(score, found - 1)[found - 1]) if len(score) > found else np.arange(len(score))
            near = near[np.lexsort((first[near], score[near]))[:found]]
            parts.append(pd.DataFrame({"query": query, "ids": vectors["ids"].to_numpy()[near], "score": score[near]}))
        return pd.concat(parts)

    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 16, ranges: int = 32, least: int = 64, sample_rows: int = 20_000, cell_rows: int = 1000) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, without the query itself.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among them. Each
    curve is cut into ``ranges`` key ranges of ``least`` vectors or more, fitted on about
    ``sample_rows`` rows. ``cell_rows`` is the usual number of vectors, and of queries, that
    are compared at once. Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "embedding").where(usable("embedding"))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == length.length)
    # Of equal vectors the first k + 1 ids are enough for any query.
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = stored(rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = rows.where(is_query)
    queries = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "query-vectors")
    count, n_queries = distinct.count(), queries.count()
    sample = distinct.where(F.pmod(F.xxhash64("ids"), F.lit(1_000_000)) < min(1.0, sample_rows / count) * 1_000_000).select("embedding").toArrow()["embedding"]
    if not len(sample) or not n_queries:
        sample = distinct.select("embedding").limit(1).toArrow()["embedding"]
    index = Curves(_matrix(sample.combine_chunks()), curves, ranges, least)
    # A key range with many vectors or queries is dealt out over several cells.
    parts = [np.ceil(share * count / cell_rows).astype(int).clip(1) for share in index.share]
    query_parts = max(1, round(3 * n_queries / min(len(s) for s in index.share) / cell_rows))
    shared = spark.sparkContext.broadcast((index, parts, query_parts))

    def cell(curve: int, range_: np.ndarray, part: np.ndarray, query_part: np.ndarray) -> pa.Array:
        return pa.array((((curve * (ranges + 1) + range_) << 40) + (part << 20) + query_part).astype(np.int64))

    def place_vectors(batches):
        index, parts, query_parts = shared.value
        for batch in batches:
            points, salt = _matrix(batch["embedding"]), batch["ids"].flatten().to_numpy()[batch["ids"].offsets.to_numpy()[:-1] - batch["ids"].offsets[0].as_py()]
            for curve in range(len(parts)) if len(batch) else ():
                range_ = index.ranges(points, curve)
                for query_part in range(query_parts):
                    yield pa.RecordBatch.from_arrays([cell(curve, range_, salt % parts[curve][range_], np.full(len(salt), query_part)), batch["ids"], batch["embedding"]], ["cell", "ids", "embedding"])

    def place_queries(batches):
        index, parts, query_parts = shared.value
        for batch in batches:
            points, salt = _matrix(batch["embedding"]), batch["query"].to_numpy() // 100 % query_parts
            for curve in range(len(parts)) if len(batch) else ():
                own = index.ranges(points, curve)
                for step in (-1, 0, 1):
                    there = np.flatnonzero((own + step >= 0) & (own + step < len(parts[curve])))
                    for part in range(parts[curve].max()):
                        some = there[parts[curve][own[there] + step] > part]
                        chosen = batch.take(pa.array(some))
                        yield pa.RecordBatch.from_arrays([cell(curve, own[some] + step, np.full(len(some), part), salt[some]), chosen["query"], chosen["embedding"]], ["cell", "query", "embedding"])

    kind = dict(distinct.dtypes)["embedding"]
    placed = map_arrow(distinct.select("ids", "embedding"), place_vectors, f"cell bigint, ids array<bigint>, embedding {kind}")
    looking = map_arrow(queries.select("query", "embedding"), place_queries, f"cell bigint, query bigint, embedding {kind}")
    found = looking.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(_rank(k + 1), "query bigint, ids array<bigint>, score double")
    # Windows of all curves merge.
    merged = found.groupBy("query", "ids").agg(F.min("score").alias("score")).select("query", "score", F.explode("ids").alias("vec_id"))
    best = merged.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))).where(F.col("nth") <= k + 1)
    ids = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(queries, "embedding").select("query_id", "query")
    ranked = best.join(ids, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
