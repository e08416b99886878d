"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and deviation. For two
vectors these give a lower bound of their distance, and with their lengths an upper bound of
their inner product: per segment of length m, m * (mean * mean + deviation * deviation). Few
long segments give a coarse bound for all candidates; more and shorter ones tighten it for
those left. Only what may still reach the k best so far is multiplied out in whole numbers.

Queries and candidates meet in a grid of bounded blocks, and each cell returns its k best per
query, so neither side is ever held whole.
"""

from __future__ import annotations

from math import sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import shuffle_partitions, stored

# Vectors in a block of the grid.
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 65_536

# Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)

# Queries whose bounds are computed together, and candidates met at a time.
QUERIES_AT_ONCE = 64
CANDIDATES_AT_ONCE = 4_096

# Scores of vectors with larger whole components may not fit 64 bits and are summed without limit.
LARGEST = 1 << 26

# Sums of whole numbers below this are exact in floating-point arithmetic.
EXACT = 1 << 52


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted by the roots of their lengths."""
    if not vectors.shape[1]:
        return np.zeros((len(vectors), 1))
    found = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        found += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(found, axis=1)


def top_k(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) indexes of each query's ``k`` best candidates but itself.

    Of equal scores the first candidate wins. Bounds and scores are matrix products; a candidate is
    multiplied out if one of the queries at hand may need it.
    """
    coarse, fine = [(_statistics(queries, n), _statistics(vectors, n)) for n in SEGMENTS]
    asked, held = queries.astype(float), vectors.astype(float)
    lengths = np.linalg.norm(asked, axis=1)
    longest = np.linalg.norm(held, axis=1).max(initial=0)
    # Bounds are rounded numbers: a little more than their error is added.
    slack = (1e-9 * lengths + 1e-6) * (1 + longest)
    if lengths.max(initial=0) * longest >= EXACT:
        asked, held = queries, vectors
    lowest = np.iinfo(np.int64).min
    out = []
    for begin in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(begin, begin + QUERIES_AT_ONCE)
        best = np.full((len(queries[some]), k), lowest)
        kept = [np.empty(0, np.int64)] * 3
        for first in range(0, len(vectors), CANDIDATES_AT_ONCE):
            part = slice(first, first + CANDIDATES_AT_ONCE)
            least = best[:, -1:] - slack[some, None]
            left = np.flatnonzero((coarse[0][some] @ coarse[1][part].T >= least).any(axis=0)) + first
            may = (fine[0][some] @ fine[1][left].T >= least) & (query_rows[some, None] != rows[left])
            needed = may.any(axis=0)
            left, may = left[needed], may[:, needed]
            score = np.where(may, asked[some] @ held[left].T, lowest)
            enough = best[:, -1]
            if len(left) > k and enough.min() == lowest:
                enough = np.maximum(enough, np.partition(score, -k, axis=1)[:, -k])
            q, v = np.nonzero(may & (score >= enough[:, None]))
            found = [np.concatenate(x) for x in zip(kept, (q, left[v], score[q, v].astype(np.int64)))]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [x[order] for x in found]
            place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            kept = [x[place < k] for x in found]
            best[kept[0], place[place < k]] = kept[2]
        out.append((kept[0] + begin, kept[1], kept[2]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 3


def top_k_wide(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The same as ``top_k`` for whole numbers of any size, given as floating-point numbers.

    Rounded scores and their largest error leave few candidates, whose scores are then summed as
    Python's integers.
    """
    out = []
    with np.errstate(all="ignore"):  # where rounded numbers overflow, nothing is left out
        length = np.linalg.norm(vectors, axis=1)
        for i, query in enumerate(queries):
            rounded = vectors @ query
            error = 1e-15 * (4 + len(query)) * np.linalg.norm(query) * length
            other = rows != query_rows[i]
            low = (rounded - error)[other]
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            whole = list(map(int, query))
            left = np.flatnonzero(other & ~(rounded + error < least))
            scores = sorted((-sumprod(whole, list(map(int, vectors[v]))), int(v)) for v in left)
            out += [(i, v, -score) for score, v in scores[:k]]
    q, v, score = zip(*out) if out else ((), (), ())
    return np.array(q, np.int64), np.array(v, np.int64), list(score)


def _beyond(score: int, kept: int) -> bytes:
    """Sorts scores by what ``kept``, the nearest 64-bit integer, leaves of them."""
    if score == kept:
        return b"\1"
    size = (abs(score - kept).bit_length() + 7) // 8
    found = size.to_bytes(4) + abs(score - kept).to_bytes(size)
    return b"\2" + found if score > kept else b"\0" + bytes(255 - x for x in found)


def _matrix(table: pa.Table, name: str, width: int, kind: type = np.int64) -> np.ndarray:
    """The vectors of a column as rows; shorter ones end in zeros."""
    lists = table.column(name).combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), kind)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _wide_matrix(table: pa.Table, width: int) -> np.ndarray:
    """All vectors as whole floating-point numbers, from ``wide`` where they have it."""
    out = _matrix(table, "vector", width, np.float64)
    has = table.column("wide").is_valid().to_numpy()
    out[has] = np.floor(_matrix(table.filter(pa.array(has)), "wide", width, np.float64))
    return out


def search_top_k(
    vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors with the highest scores per query.

    Components count as whole numbers, floor(``scale`` * x). Queries are the rows for which
    ``is_query`` holds; all rows but the query's own are candidates, and smaller ids win ties.
    Vectors that are NULL or hold a NULL, infinite or NaN component take no part; shorter ones
    count as ending in zeros, so those without components score 0. Ranks follow the exact scores, however large; a score that no 64-bit
    integer can hold is given as the nearest one. Rows that repeat an id are vectors of their own. A table with
    fewer other rows gives fewer ranks.
    """
    value = F.col(vector_column)
    sound = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))

    def whole(x: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return scaled.cast("int")

    is_wide = F.exists(value, lambda x: F.abs(x.cast("double") * scale) > float(LARGEST))

    usable = stored(
        vectors.where(F.coalesce(sound, F.lit(False))).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.transform(value, whole).alias("vector"),
            F.when(is_wide, F.transform(value, lambda x: x.cast("double") * scale)).alias("wide"),
        ),
        "vectors",
    )
    size = usable.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")
    ).first()
    width = size.width or 0
    columns = max(1, -(-size.rows // CANDIDATE_BLOCK), shuffle_partitions(vectors))
    lines = max(1, -(-size.queries // QUERY_BLOCK))

    draw = F.xxhash64("row")
    queries = usable.where("is_query").select(
        F.pmod(draw, F.lit(lines)).cast("int").alias("line"),
        F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"),
        "row", "id", "vector", "wide",
    )
    candidates = usable.select(
        F.explode(F.sequence(F.lit(0), F.lit(lines - 1))).alias("line"),
        F.pmod(draw, F.lit(columns)).cast("int").alias("column"),
        "row", "id", "vector", "wide",
    )

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by([("id", "ascending"), ("row", "ascending")])
        rows, held_rows = asked.column("row").to_numpy(), held.column("row").to_numpy()
        if asked.column("wide").null_count < len(asked) or held.column("wide").null_count < len(held):
            q, v, exact = top_k_wide(_wide_matrix(asked, width), rows, _wide_matrix(held, width), held_rows, k)
            score = np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in exact], np.int64)
            beyond = list(map(_beyond, exact, score.tolist()))
        else:
            q, v, score = top_k(_matrix(asked, "vector", width), rows, _matrix(held, "vector", width), held_rows, k)
            beyond = [b"\1"] * len(q)
        return pa.table({
            "row": pa.array(rows[q]), "query_id": asked.column("id").take(pa.array(q)),
            "vec_id": held.column("id").take(pa.array(v)), "score": pa.array(score), "other": held.column("row").take(pa.array(v)),
            "beyond": pa.array(beyond, pa.binary()),
        })

    kind = usable.schema["id"].dataType.simpleString()
    found = (
        queries.groupBy("line", "column")
        .cogroup(candidates.groupBy("line", "column"))
        .applyInArrow(meet, f"row bigint, query_id {kind}, vec_id {kind}, score bigint, other bigint, beyond binary")
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.desc("beyond"), F.asc_nulls_last("vec_id"), "other")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
