"""Short codes for vectors: one codebook entry for each part of a vector.

Vectors become integers and are cut into equal parts; each part position has a codebook that
is moved towards its parts in a few rounds. Every assignment is exact, in integers. Most
distances are never computed, by adaptive lower bounds after Drake and Hamerly: beside each
part lie its closest entries in order, a lower bound for the distance to each of them, and one
outer bound for all other entries. When entries move, the bounds fall by as much as they
moved. Only entries whose bound no longer proves that they are farther than the part's own
entry are compared again. How many close entries are kept follows from how many were needed.

Bounds and vectors are stored between rounds, so each round is one pass over the rows and a
lost executor repeats only its own tasks. Codebooks are all that reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import map_arrow, stored, table

#: Components of this size and more would leave the range of exact integer distances.
LARGEST = 2.0**18


def whole_numbers(vector: str, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def finite(vector: str) -> Column:
    """Whether an array column holds a vector whose components are all known and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def _lowered(bounds: np.ndarray) -> np.ndarray:
    """Bounds as half-precision numbers that are never larger."""
    bounds = np.clip(bounds, 0, 60_000)
    short = bounds.astype(np.float16)
    return np.where(short > bounds, np.nextafter(short, np.float16(0)), short)


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of (rows, width) parts to (entries, width) or (rows, n, width) entries."""
    total = 0
    for i in range(parts.shape[1]):
        gap = parts[:, i, None] - entries[..., i]
        total = total + gap * gap
    return total


class Near:
    """The ``kept`` closest entries of each row's part, its own first, with lower bounds.

    ``bounds[:, j]`` holds for entry ``ids[:, j]``, and the last column for all entries that
    aren't listed.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.ids, self.bounds = ids, bounds

    @classmethod
    def measured(cls, parts: np.ndarray, entries: np.ndarray, kept: int) -> tuple[Near, np.ndarray]:
        """Compare every part with every entry; also gives the squared distances to the own entries."""
        squares = _squares(parts, entries)
        kept = min(kept, len(entries))
        # The entry's number as the last digit settles ties.
        ranked = squares * len(entries) + np.arange(len(entries))
        if kept < len(entries):
            ranked = np.partition(ranked, kept, axis=1)
            outer = np.sqrt((ranked[:, kept] // len(entries)).astype(np.float64))
        else:
            outer = np.full(len(parts), np.inf)
        first = np.sort(ranked[:, :kept], axis=1)
        bounds = np.sqrt((first // len(entries)).astype(np.float64))
        return cls(first % len(entries), np.column_stack([bounds, outer])), first[:, 0] // len(entries)

    def moved(self, parts: np.ndarray, entries: np.ndarray, moves: np.ndarray) -> tuple[Near, np.ndarray, np.ndarray]:
        """The state after the entries moved by ``moves``.

        Also gives the squared distances to the own entries, and up to which listed entry each
        row had to look; beyond the last if it had to look at all entries.
        """
        kept = self.ids.shape[1]
        ids, squares = self.ids, _squares(parts, entries[self.ids[:, :1]])[:, 0]
        reach = np.sqrt(squares.astype(np.float64))[:, None] * (1 + 1e-9) + 1e-9
        bounds = self.bounds - np.column_stack([moves[ids], np.full(len(parts), moves.max())])
        bounds[:, 0] = 0
        open_ = bounds <= reach  # the own entry always is
        looked = np.where(open_[:, kept], kept + 1, kept - np.argmax(open_[:, kept - 1 :: -1], axis=1))
        best = ids[:, 0].copy()
        some = np.flatnonzero((looked > 1) & (looked <= kept))
        exact = _squares(parts[some], entries[ids[some]])
        # The entry's number as the last digit settles ties.
        winner = np.where(open_[some, :kept], exact * len(entries) + ids[some], np.iinfo(np.int64).max).min(axis=1)
        best[some], squares[some] = winner % len(entries), winner // len(entries)
        bounds[some, :kept] = np.where(open_[some, :kept], np.sqrt(exact.astype(np.float64)), bounds[some, :kept])
        bounds[:, :kept][ids == best[:, None]] = -1  # goes to the front
        order = np.argsort(bounds[:, :kept], axis=1, kind="stable")
        ids = np.take_along_axis(ids, order, axis=1)
        bounds[:, :kept] = np.take_along_axis(bounds[:, :kept], order, axis=1)
        everything = np.flatnonzero(looked > kept)
        if len(everything):
            fresh, squares[everything] = Near.measured(parts[everything], entries, kept)
            ids[everything], bounds[everything] = fresh.ids, fresh.bounds
        return Near(ids, bounds), squares, looked

    def cut(self, kept: int) -> Near:
        """Keep only the first ``kept`` entries; the outer bound then covers the others too."""
        if kept >= self.ids.shape[1]:
            return self
        return Near(self.ids[:, :kept], np.column_stack([self.bounds[:, :kept], self.bounds[:, kept:].min(axis=1)]))


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _bytes(column: pa.Array, dtype, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), *shape)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _of_one_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that list equally many entries come together."""
    for batch in batches:
        lengths = pc.binary_length(batch["ids"])
        for length in pc.unique(lengths):
            yield batch.filter(pc.equal(lengths, length))


class Assigner:
    """Assigns the parts of batches of vectors to the entries of their codebooks.

    ``moves`` says how far each entry moved since the bounds in the batches were stored; None
    if there are none yet. The last assignment gives no bounds.
    """

    def __init__(self, books: np.ndarray, moves: np.ndarray | None, last: bool):
        self.books, self.moves, self.last = books, moves, last

    def _assign(self, batch: pa.RecordBatch, values: np.ndarray) -> tuple[list[Near], list[np.ndarray]]:
        parts, n_entries, _ = self.books.shape
        least = max(2, n_entries // 8)
        if self.moves is None:
            return zip(*[Near.measured(values[:, p], self.books[p], 2 * least) for p in range(parts)])
        listed = len(batch["ids"][0].as_py()) // parts
        ids = _bytes(batch["ids"], np.uint8, parts, listed).astype(np.int64)
        bounds = _bytes(batch["bounds"], np.float16, parts, listed + 1).astype(np.float64)
        states, squares, looked = zip(*[Near(ids[:, p], bounds[:, p]).moved(values[:, p], self.books[p], self.moves[p]) for p in range(parts)])
        # Keep as many as nineteen parts in twenty needed; more than before if that wasn't enough.
        wanted = int(np.quantile(np.concatenate(looked), 0.95, method="higher"))
        if wanted > listed and not self.last:
            return [Near.measured(values[:, p], self.books[p], 2 * listed)[0] for p in range(parts)], squares
        return [s.cut(max(least, wanted)) for s in states], squares

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = self.books.shape
        for batch in batches if self.moves is None else _of_one_length(batches):
            if not len(batch):
                continue
            states, squares = self._assign(batch, _matrix(batch["numbers"], np.int64).reshape(len(batch), parts, width))
            found = {"vec_id": batch["vec_id"], "label": batch["label"]}
            found["own"] = _binary(np.stack([s.ids[:, 0] for s in states], axis=1).astype(np.uint8))
            found["error"] = pa.array(np.sum(squares, axis=0), pa.int64())
            if not self.last:
                found["numbers"] = batch["numbers"]
                found["ids"] = _binary(np.stack([s.ids for s in states], axis=1).astype(np.uint8))
                found["bounds"] = _binary(_lowered(np.stack([s.bounds for s in states], axis=1)))
            yield pa.RecordBatch.from_pydict(found)


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, n_entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            slots = _bytes(batch["own"], np.uint8, parts) + np.arange(parts) * n_entries
            values = _matrix(batch["numbers"], np.int64).reshape(-1, width)
            for i in range(width):
                # Sums of 32-bit numbers over one batch are exact in double precision.
                total[:, i] += np.bincount(slots.ravel(), weights=values[:, i], minlength=len(total)).astype(np.int64)
            total[:, width] += np.bincount(slots.ravel(), minlength=len(total))
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(total[used, i]) for i in range(width + 1)]], ["slot", *[f"s{i}" for i in range(width + 1)]])

    names = [f"s{i}" for i in range(width + 1)]
    partial = map_arrow(assigned.select("numbers", "own"), sums, "slot bigint, " + ", ".join(f"{n} bigint" for n in names))
    found = partial.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow()  # one row an entry at most
    moved = books.reshape(-1, width).copy()
    if len(found):
        total = np.stack([found[n].to_numpy() for n in names], axis=1)
        moved[found["slot"].to_numpy()] = total[:, :width] // total[:, width:]
    return moved.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, embedding, label), and the codebooks.

    Components become ``floor(scale * x)``. Each codebook starts as the parts of the
    ``entries`` (256 at most) smallest vec_ids and takes ``rounds`` steps of k-means. Returns
    ``vec_id, label, own, error``, with one byte for each part in ``own`` and the squared
    distances summed over the parts in ``error``, and the codebooks as an array (part, entry, component).

    Vectors that are null, empty or hold a null, infinite or NaN component get no code, nor do
    those with components of ``LARGEST`` or more, or of another length than most; that length
    must be a multiple of ``parts``. Repeated rows each count and get the same code. A null
    vec_id comes last. Without any vectors the codebooks are empty, and so is the result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has from 1 to 256 entries")
    kept = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding").where(finite("embedding") & (F.size("embedding") > 0))
    length = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    kind = dict(kept.dtypes)["label"]
    if length is None:
        return vectors.sparkSession.createDataFrame([], f"vec_id bigint, label {kind}, own binary, error bigint"), np.zeros((parts, 0, 0), dtype=np.int64)
    if length.length % parts:
        raise ValueError(f"vectors of {length.length} components can't be cut into {parts} equal parts")
    rows = kept.where(F.size("embedding") == length.length).select("vec_id", "label", whole_numbers("embedding", scale).alias("numbers"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).select("numbers").toArrow()["numbers"].combine_chunks()
    books = _matrix(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    moves = None
    schema = f"vec_id bigint, label {kind}, own binary, error bigint"
    for turn in range(rounds):
        rows = stored(map_arrow(rows, Assigner(books, moves, False), f"{schema}, numbers array<int>, ids binary, bounds binary"), f"vector-bounds-{turn}")
        moved = _moved_books(rows, books)
        moves = np.sqrt(((moved - books) ** 2).sum(axis=2).astype(np.float64)) * (1 + 1e-9)
        books = moved
    return stored(map_arrow(rows, Assigner(books, moves, True), schema), "vector-codes"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    codes, books = compress(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.lower(F.hex("own")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
