"""Nearest-neighbour search by inner product, implemented as a block matrix join on int8-quantised vectors.

Each pair of query block and candidate block is processed in one task. Products of the quantised codes give lower
and upper bounds on each score. A pair is rescored in double precision only if its upper bound reaches the query's
k-th best lower bound, so the result matches a brute-force search. Nothing is broadcast.

Query blocks are processed in passes just large enough to keep the cluster busy. This keeps the disk space used by
replicated blocks at any one time proportional to the input size.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.tasks import Batches, Columns, map_batches, iter_sorted_groups
from clickrefine.scratch import Staged, stage

# Vector components per block. Each side is replicated once per block of the other, so larger blocks shuffle less.
BLOCK_VALUES = 1 << 20
TILE_QUERIES = 256
TILE_CANDIDATES = 2048
_QUANTISED_MAX = 127

# (score, negated candidate id), so that a greater entry ranks higher and ties go to the smaller id.
HeapEntry = tuple[float, int]


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches the candidate with
    the same id, ties go to the smaller id, and all candidates are returned if there are fewer than `k`. A row is
    dropped if its id is null, or its vector is null, empty, all zeros or contains a null or non-finite value. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Vectors of different dimensions are not
    compared. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    staged_queries = _stage_valid_vectors(queries)
    staged_candidates = _stage_valid_vectors(candidates)
    n_rows, n_columns = (
        (side.measures["values"] or 0) // block_values + 1
        for side in (staged_queries, staged_candidates)
    )
    rows_per_pass = (
        2 * queries.sparkSession.sparkContext.defaultParallelism // n_columns + 1
    )
    block_dfs = staged_queries.rows.withColumn(
        "row", _block_id(n_rows)
    ), staged_candidates.rows.withColumn("column", _block_id(n_columns))
    pass_dfs = (
        _join_blocks(
            *block_dfs, range(n_rows)[start : start + rows_per_pass], n_columns, k
        )
        for start in range(0, n_rows, rows_per_pass)
    )
    return reduce(DataFrame.unionByName, (stage(df).rows for df in pass_dfs))


def _join_blocks(
    queries: DataFrame, candidates: DataFrame, rows: range, n_columns: int, k: int
) -> DataFrame:
    """Return the top `k` neighbours of the queries in the given `rows` of the block grid."""

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_sorted_groups(batches, block_keys):
            is_query = block["is_query"].to_numpy(zero_copy_only=False)
            if is_query.any() and not is_query.all():
                yield from _search_block(
                    _Vectors.of(block.filter(is_query)),
                    _Vectors.of(block.filter(~is_query)),
                    k,
                )

    block_keys = ["length", "row", "column"]
    selected_queries = queries.where(F.col("row").between(rows[0], rows[-1]))
    replicated_queries = selected_queries.selectExpr(
        "*", "true AS is_query", f"explode(sequence(0L, {n_columns - 1}L)) AS column"
    )
    replicated_candidates = candidates.selectExpr(
        "*", "false AS is_query", f"explode(sequence({rows[0]}L, {rows[-1]}L)) AS row"
    )
    blocks_df = (
        replicated_queries.unionByName(replicated_candidates)
        .repartition(*block_keys)
        .sortWithinPartitions(*block_keys)
    )
    block_top_k_df = map_batches(
        blocks_df,
        search_partition,
        "query_id long, scores array<double>, vec_ids array<long>",
    )
    by_query_df = block_top_k_df.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return map_batches(
        by_query_df,
        partial(_merge_top_k, k=k),
        "query_id long, rank int, vec_id long, score double",
    )


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _stage_valid_vectors(vectors: DataFrame) -> Staged:
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    infinity = float("inf")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_valid = (
        has_no_nulls
        & (min_value > -infinity)
        & (max_value < infinity)
        & ((min_value != 0) | (max_value != 0))
    )
    valid_df = (
        vectors.where(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    return stage(
        valid_df.withColumn("length", F.size("embedding")), values=F.sum("length")
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors sorted by id, with their quantised `codes`. `norms` and `errors` hold the L2 norm and quantisation
    error of each vector after dividing it by its scale.
    """

    ids: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Vectors":
        rows = rows.sort_by("vec_id")
        values = (
            rows["embedding"]
            .flatten()
            .cast(pa.float64(), safe=False)
            .to_numpy()
            .reshape(len(rows), -1)
        )
        scales = np.maximum(
            np.abs(values).max(axis=1) / _QUANTISED_MAX, np.finfo(np.float64).tiny
        )
        scaled = values / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1)
        # The last term covers floating-point rounding error in the bounds themselves.
        errors = (
            np.linalg.norm(scaled - codes, axis=1)
            + (values.shape[1] + 4) * np.finfo(np.float32).eps * norms
        )
        return cls(rows["vec_id"].to_numpy(), values, codes, scales, norms, errors)

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(*(column[rows] for column in vars(self).values()))

    def tiles(self, size: int) -> list["_Vectors"]:
        return [self[start : start + size] for start in range(0, len(self.ids), size)]

    def first_copies(self, max_copies: int) -> "_Vectors":
        """Keep at most `max_copies` of each distinct vector, preferring the smallest ids."""
        dedup_keys = pd.Series([row.tobytes() for row in self.values])
        return self[
            (
                dedup_keys.groupby(dedup_keys, sort=False).cumcount() < max_copies
            ).to_numpy()
        ]


def _search_block(queries: _Vectors, candidates: _Vectors, k: int) -> Iterator[Columns]:
    # Duplicates beyond the first k + 1 always lose the tie-break on id, even after a self-match is excluded.
    candidate_tiles = candidates.first_copies(k + 1).tiles(TILE_CANDIDATES)
    for query_tile in queries.tiles(TILE_QUERIES):
        heaps: list[list[HeapEntry]] = [[] for _ in query_tile.ids]
        thresholds = np.full(len(heaps), -np.inf)
        for candidate_tile in candidate_tiles:
            for row, entry in _top_k_pairs(query_tile, candidate_tile, thresholds, k):
                heap = heaps[row]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
                if len(heap) == k:
                    thresholds[row] = heap[0][0]
        yield query_tile.ids, [[score for score, _ in heap] for heap in heaps], [
            [-neg_id for _, neg_id in heap] for heap in heaps
        ]


@np.errstate(all="ignore")
def _top_k_pairs(
    queries: _Vectors, candidates: _Vectors, bars: np.ndarray, k: int
) -> Iterator[tuple[int, HeapEntry]]:
    """Return each query's top `k` candidates in a tile whose exact scores reach its current threshold in `bars`."""
    rows, columns = np.divmod(
        np.flatnonzero(_prune_candidates(queries, candidates, bars, k)),
        len(candidates.ids),
    )
    scores = np.zeros(len(rows))
    chunk_size = BLOCK_VALUES // queries.values.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        # cumsum has a fixed summation order, so identical vectors get identical scores.
        scores[chunk] = np.cumsum(
            queries.values[rows[chunk]] * candidates.values[columns[chunk]], axis=1
        )[:, -1]
    eligible = np.flatnonzero(
        (scores >= bars[rows]) & (queries.ids[rows] != candidates.ids[columns])
    )
    eligible = eligible[np.lexsort((-scores[eligible], rows[eligible]))]
    top_k = eligible[
        np.arange(len(eligible)) - np.searchsorted(rows[eligible], rows[eligible]) < k
    ]
    return zip(
        rows[top_k].tolist(),
        _to_heap_entries(
            scores[top_k].tolist(), candidates.ids[columns[top_k]].tolist()
        ),
    )


def _prune_candidates(
    queries: _Vectors, candidates: _Vectors, bars: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the pairs whose upper bound reaches the query's score threshold in `bars`.

    A query that has no threshold yet uses its k-th best lower bound. The error in a product of codes is at most
    e|x| + (|q| + e)f, where e and f are the quantisation errors of q and x. Two extra columns include this term in
    the matrix product, which uses floats only because they have a fast matmul routine.
    """
    candidate_matrix = np.column_stack(
        [candidates.codes, candidates.norms, candidates.errors]
    ).astype(np.float32)

    def compute_bounds(sign: int) -> np.ndarray:
        query_matrix = np.column_stack(
            [
                queries.codes,
                sign * queries.errors,
                sign * (queries.norms + queries.errors),
            ]
        )
        return (
            query_matrix.astype(np.float32) @ candidate_matrix.T
        ) * candidates.scales

    bars = bars / queries.scales
    if np.isneginf(bars).any() and len(candidates.ids) > k:
        # Use k + 1 because one of the candidates may be the query itself.
        bars = np.maximum(
            bars, np.partition(compute_bounds(-1), -k - 1, axis=1)[:, -k - 1]
        )
    return compute_bounds(1) >= bars[:, None]


def _merge_top_k(batches: Batches, k: int) -> Iterator[Columns]:
    """Merge and rank each query's per-block results, retaining at most `k` of them at a time."""

    def iter_ranked_rows() -> Iterator[tuple]:
        block_results = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_results in groupby(block_results, key=itemgetter(0)):
            nearest = heapq.nlargest(
                k,
                (
                    entry
                    for _, scores, ids in query_results
                    for entry in _to_heap_entries(scores, ids)
                ),
            )
            yield from (
                (query_id, rank, -neg_id, score)
                for rank, (score, neg_id) in enumerate(nearest, 1)
            )

    rows = iter_ranked_rows()
    while batch := list(islice(rows, 10_000)):
        yield [list(column) for column in zip(*batch)]


def _to_heap_entries(
    scores: Iterable[float], ids: Iterable[int]
) -> Iterator[HeapEntry]:
    return ((score, -vec_id) for score, vec_id in zip(scores, ids))
