"""How the operators run on a cluster: Arrow functions, tables between steps, key filters."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridfall.session import shared_dir, ship_package


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` whose workers can import this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared storage and read it back.

    That cuts the lineage like a checkpoint, survives lost executors, and gives the
    planner the table's true size, so that it broadcasts only what it has measured.
    """
    path = shared_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rows_without_id(*columns: str) -> Callable:
    """Let an operator treat each row with a null ``doc_id`` as a document of its own.

    The operator's first DataFrame gets ids in such rows, after all others. In the result
    they are null again, in each of ``columns``.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(*args, **kwargs) -> DataFrame:
            at = next(i for i, x in enumerate(args) if isinstance(x, DataFrame))
            docs = args[at]
            if docs.where("doc_id is null").isEmpty():
                return operator(*args, **kwargs)
            last = docs.agg(F.max("doc_id")).first()[0]
            last = -1 if last is None else last
            # Numbers without gaps, as there may be little room above ids that are hashes.
            held = stored(docs.where("doc_id is null").withColumn("doc_id", F.monotonically_increasing_id()), "rows-without-id")
            task = F.shiftright("doc_id", 33)
            tasks = held.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
            tasks = stored(tasks.select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("before")), "rows-before")  # one row per task
            number = F.lit(last) + 1 + F.col("before") + F.col("doc_id").bitwiseAND(F.lit((1 << 33) - 1))
            named = held.join(tasks, task == F.col("task")).withColumn("doc_id", number).select(docs.columns)
            found = operator(*args[:at], docs.where("doc_id is not null").unionByName(named), *args[at + 1 :], **kwargs)
            return found.withColumns({c: F.when(F.col(c) <= last, F.col(c)).cast(docs.schema["doc_id"].dataType) for c in columns})

        return run

    return decorate


class KeyFilter:
    """A bitmap of fixed size that says whether a 64-bit key may occur in a column.

    It spares a shuffle the rows that can't find a partner. Its size doesn't depend on
    the data: more keys only let more rows pass, and a join decides about those.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, df: DataFrame, column: str, log2_bits: int = 23) -> KeyFilter:
        """Build from a bigint column of ``df``; at most ``2**log2_bits / 64`` rows reach the driver."""
        slot = F.col(column).bitwiseAND(F.lit((1 << log2_bits) - 1))
        bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
        rows = df.where(F.col(column).isNotNull()).groupBy(F.shiftright(slot, 6).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros(1 << (log2_bits - 6), dtype=np.uint64)
        words[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        slots = (keys & np.uint64(len(self.words) * 64 - 1)) >> np.uint64(6)
        return (self.words[slots] >> (keys & np.uint64(63))) & np.uint64(1) == 1
