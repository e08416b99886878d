"""Vectors compressed to a few bytes: each part of a vector becomes the number of a similar part.

Every part position has a codebook that is improved in rounds, as in k-means. A part remembers its
nearest entries with a lower bound of each one's distance, in order, and one outer bound for all
other entries. When entries move, bounds shrink by as much. A part whose own entry is nearer than
all bounds stays where it is; only the others look again, first among the entries they remember
and, where the outer bound doesn't rule out the rest, among all. Bounds only ever exclude entries:
what decides between the others is their exact integer distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.frames import stored
from starforge.operators.skew import split_join

# One in so many entries is remembered at first. Memory of a part takes 3 bytes for each.
REMEMBERED = 16

# The share of parts whose search should end among the remembered entries.
SETTLED = 0.99

# Integer components up to this size have squared distances that 64-bit integers hold.
PLAIN = 2**26

# Vectors that are compared at a time.
ROWS = 2_000

MOST_LONG = 2**63 - 1


def _whole(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """floor(256 x) of all components as (vector, part, position), filled up with zeros.

    Components beyond ``PLAIN`` make Python integers of all, which are slower and of any size.
    """
    flat = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if flat.size and np.abs(flat).max() > PLAIN:
        flat = np.array([int(x) for x in flat.tolist()], object)
    else:
        flat = flat.astype(np.int64)
    length = len(flat) // len(vectors)
    whole = np.zeros((len(vectors), -(-length // parts) * parts), flat.dtype)
    whole[:, :length] = flat.reshape(len(vectors), length)
    return whole.reshape(len(vectors), parts, -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances over the last axis."""
    step = a - b
    return (step * step).sum(axis=-1)


def _below(squares: np.ndarray) -> np.ndarray:
    """Distances as 16-bit floats that are never too large."""
    return np.minimum(np.sqrt(squares.astype(np.float64)) * 0.998, 65_000).astype(np.float16)


class Remembered:
    """For (vector, part): the nearest entries, a bound for each, and one for all others."""

    def __init__(self, near: np.ndarray, bounds: np.ndarray, outer: np.ndarray):
        self.near, self.bounds, self.outer = near, bounds, outer

    @classmethod
    def nearest(cls, squares: np.ndarray, keep: int) -> Remembered:
        """From the distances to all entries; ties go to the smaller number."""
        order = np.argsort(squares, axis=-1, kind="stable")
        near = order[..., :keep]
        last = np.take_along_axis(squares, order[..., keep : keep + 1], -1)
        outer = _below(last)[..., 0] if last.shape[-1] else np.full(near.shape[:-1], np.inf, np.float16)
        return cls(near.astype(np.uint8), _below(np.take_along_axis(squares, near, -1)), outer)

    def moved(self, steps: np.ndarray, keep: int) -> Remembered:
        """After each part's entries have moved by ``steps``; only ``keep`` entries stay known."""
        own = np.arange(len(steps))[None, :, None]
        bounds = self.bounds.astype(np.float64) - steps[own, self.near]
        outer = self.outer.astype(np.float64) - steps.max(axis=1)
        outer = np.minimum(outer, bounds[..., keep:].min(axis=-1, initial=np.inf))
        return Remembered(self.near[..., :keep], bounds[..., :keep], outer)


def _assign_all(whole: np.ndarray, book: np.ndarray, keep: int) -> Remembered:
    return Remembered.nearest(_squares(whole[:, :, None], book[None]), keep)


def _assign_again(whole: np.ndarray, book: np.ndarray, known: Remembered) -> tuple[Remembered, np.ndarray]:
    """Each part's nearest entries now, and how many remembered ones could have been the nearest."""
    keep = known.near.shape[-1]
    part = np.arange(book.shape[0])[None, :]
    reach = np.sqrt(_squares(whole, book[part, known.near[..., 0]]).astype(np.float64)) * 1.001
    wanted = (known.bounds[..., 1:] <= reach[..., None]).sum(axis=-1) + 1
    far = known.outer <= reach
    wanted[far] = keep + 1
    near, bounds, outer = known.near.copy(), known.bounds.copy(), known.outer.copy()

    v, p = np.nonzero((wanted > 1) & ~far)
    if len(v):
        # In order of their numbers, so that ties go to the smaller one.
        choice = np.sort(near[v, p], axis=-1)
        squares = _squares(whole[v, p][:, None], book[p[:, None], choice])
        order = np.argsort(squares, axis=-1, kind="stable")
        near[v, p] = np.take_along_axis(choice, order, -1)
        bounds[v, p] = _below(np.take_along_axis(squares, order, -1))
    v, p = np.nonzero(far)
    if len(v):
        fresh = Remembered.nearest(_squares(whole[v, p][:, None], book[p]), keep)
        near[v, p], bounds[v, p], outer[v, p] = fresh.near, fresh.bounds, fresh.outer
    low = lambda x: np.where(x > 0, np.minimum(x * 0.999, 65_000), np.maximum(x * 1.001, -65_000)).astype(np.float16)
    return Remembered(near, low(bounds), low(outer)), wanted


def _usable(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    kind = vectors.schema[vector_column].dataType
    exact = isinstance(kind.elementType, (T.FloatType, T.DoubleType))
    vector = F.col(vector_column) if exact else F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(vector.isNotNull() & finite).select(
        F.col(id_column).alias("vec_id"), vector.alias("vector"), F.col(label_column).alias("label")
    )


def _better_book(coded: DataFrame, book: np.ndarray) -> tuple[np.ndarray, int]:
    """Every entry as the mean of its parts, rounded down, and how many entries to remember next."""
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(book.shape, object)
        counts = np.zeros((parts, entries), np.int64)
        wanted = np.zeros(entries + 2, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _whole(batch.column(0), parts)
            near = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(whole), parts)
            wanted += np.bincount(np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8), minlength=entries + 2)
            for p in range(parts):
                some = np.zeros((entries, width), whole.dtype)
                np.add.at(some, near[:, p], whole[:, p])
                sums[p] += some
                counts[p] += np.bincount(near[:, p], minlength=entries)
        used = np.argwhere(counts > 0).tolist()
        rows = [(p * entries + e, int(counts[p, e]), list(map(str, sums[p, e].tolist()))) for p, e in used]
        rows += [(-1 - i, int(n), []) for i, n in enumerate(wanted) if n]
        if rows:
            kinds = (pa.int32(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), ["entry", "n", "sums"])

    def total(table: pa.Table) -> pa.Table:
        sums = [sum(map(int, column)) for column in zip(*table["sums"].to_pylist())]
        n = sum(table["n"].to_pylist())
        return pa.table({
            "entry": table["entry"].slice(0, 1),
            "n": pa.array([n], pa.int64()),
            "sums": pa.array([[str(s // n) for s in sums]], pa.list_(pa.string())),
        })

    # One row a task for every entry, and one for every length of search.
    schema = "entry int, n bigint, sums array<string>"
    found = coded.select("vector", "nearest", "wanted").mapInArrow(add, schema).groupBy("entry").applyInArrow(total, schema)
    means, searches = book.astype(object), np.zeros(entries + 2)
    for row in found.collect():
        if row.entry < 0:
            searches[-1 - row.entry] = row.n
        else:
            means[row.entry // entries, row.entry % entries] = list(map(int, row.sums))
    enough = int(np.searchsorted(np.cumsum(searches), SETTLED * searches.sum()))
    return _plain(means), max(1, enough)


def _plain(book: np.ndarray) -> np.ndarray:
    """The codebooks as 64-bit integers, if these hold all distances."""
    return book.astype(np.int64) if not book.size or max(map(abs, book.flat)) <= PLAIN else book.astype(object)


def _lengths(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    return np.sqrt(_squares(new.astype(object), old.astype(object)).astype(np.float64)) * 1.000001


def _code(vectors: DataFrame, book: np.ndarray, keep: int, steps: np.ndarray | None = None) -> DataFrame:
    """Vectors with the nearest entry of each part, its squared distance, and what to remember."""
    parts = len(book)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for batch in (big.slice(i, ROWS) for i in range(0, big.num_rows, ROWS)):
                whole, n = _whole(batch.column(1), parts), batch.num_rows
                if steps is None:
                    known, wanted = _assign_all(whole, book, keep), np.ones((n, parts), np.uint8)
                else:
                    size = len(batch.column(6)[0].as_py()) // parts
                    read = lambda i, kind: np.frombuffer(b"".join(batch.column(i).to_pylist()), kind).reshape(n, parts, -1)
                    known = Remembered(read(6, np.uint8), read(7, np.float16), read(8, np.float16)[..., 0])
                    known, wanted = _assign_again(whole, book, known.moved(steps, min(keep, size)))
                own = known.near[..., 0]
                errors = _squares(whole, book[np.arange(parts)[None], own]).sum(axis=1)
                data = [own, wanted.astype(np.uint8), known.near, known.bounds, known.outer]
                nearest, wanted, *memory = ([x[i].tobytes() for i in range(n)] for x in data)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(nearest), pa.array([min(int(e), MOST_LONG) for e in errors], pa.int64()),
                     pa.array(wanted), *map(pa.array, memory)],
                    names,
                )

    added = "nearest binary, error bigint, wanted binary, near binary, bounds binary, outer binary"
    base = vectors.select("vec_id", "vector", "label")
    schema = T.StructType([*base.schema, *T.StructType.fromDDL(added)])
    names = schema.names
    return (base if steps is None else vectors.select(*names)).mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every vector.

    A component x counts as floor(256 x). Codebooks begin with the parts of the ``entries`` vectors
    with the smallest ids (at most 256), and each round replaces an entry by the mean of its parts,
    rounded down. ``code`` has two hexadecimal digits a part, ``error`` is the squared distance to
    the coded vector, and ``label_error`` its sum over all vectors of equal label, NULLs together.

    Vectors that are NULL, hold NULL or non-finite components, or aren't as long as the one with the
    smallest id, take no part. Ties go to the entry with the smaller number. Repeated rows count
    each time; those with equal ids are ordered by their components. Missing components of the last
    part count as 0, and errors that no 64-bit integer holds as the largest one. Other columns are
    dropped. An empty table gives an empty result.
    """
    usable = _usable(vectors, id_column, vector_column, label_column)
    length = usable.orderBy("vec_id", "vector").select(F.size("vector").alias("n")).first()
    usable = usable.where(F.size("vector") == (length.n if length else 0))
    first = usable.orderBy("vec_id", "vector").limit(entries).toArrow()["vector"].combine_chunks()
    book = _plain(_whole(first, parts).transpose(1, 0, 2)) if len(first) else np.zeros((parts, 1, 1), np.int64)
    keep = max(1, book.shape[1] // REMEMBERED)
    coded = _code(usable, book, keep)
    for i in range(rounds):
        coded = stored(coded, "vector-codes")
        better, enough = _better_book(coded, book)
        keep = min(keep, enough) if i else keep
        coded = _code(coded, better, keep, _lengths(book, better))
        book = better
    coded = stored(coded.select("vec_id", "label", "nearest", "error"), "vector-codes")

    checksum = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    rows = coded.select(
        "vec_id", F.lower(F.hex("nearest")).alias("code"), "error", F.concat(F.lit("="), F.col("label").cast("string")).alias("key")
    ).fillna({"key": ""})
    sums = rows.groupBy("key").agg(F.sum(F.col("error").cast("decimal(38, 0)")).alias("sum"))
    label_error = F.least("sum", F.lit(MOST_LONG).cast("decimal(38, 0)")).cast("long")
    return split_join(rows, sums, "key").select(
        "vec_id", "code", "error", label_error.alias("label_error"), F.lit(checksum).alias("codebooks_sha256")
    )
