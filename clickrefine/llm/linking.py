"""Link similar documents within groups of any size without enumerating all pairs."""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.graph.components import relabel
from clickrefine.llm.kernels.arrays import combine_hashes
from clickrefine.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    with_computed_columns,
)
from clickrefine.operators.joins import (
    Salting,
    count_metrics,
    lookup,
    lookup_with_counts,
)
from clickrefine.scratch import Staged, stage

# Approximate limits on payload bytes and documents for one side of a tile. Whichever is reached first applies.
TILE_BYTES = 4 * 1024 * 1024
TILE_DOCUMENTS = 256
# Groups that need at most this many tiles are not worth pruning first.
FEW_TILES = 64
# A large group gets another pivot if the previous one matched at least this fraction of its query members.
MIN_PIVOT_MATCH_FRACTION = 1 / 16
PIVOT_SAMPLE_SIZE = 16
EDGES_PER_TASK = 1_000_000
_MEMBER_COLUMNS = ("group", "doc_id", "weight", "asks", "answers")

# Takes documents (doc_id, component_id) and returns those that could match an input document in another component,
# with their `size` and `reach`, an upper bound on the size of any such match.
SimilarityBounds = Callable[[DataFrame], DataFrame]


class Similarity(Protocol):
    """A symmetric similarity predicate on document payloads."""

    def of_pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each left payload is similar to the corresponding right payload."""

    def of_tile(self, payloads: pa.Array, query_indices: np.ndarray) -> np.ndarray:
        """Return whether each payload at `query_indices` is similar to each of the other payloads."""


def link_within_groups(
    members: DataFrame,
    documents: Staged,
    similarity: Similarity,
    compute_bounds: SimilarityBounds,
) -> DataFrame:
    """Return edges (a, b) that form the same connected components as all similar pairs within each group.

    `members` is (group, doc_id). `documents` is (doc_id, payload, standing), where `standing` is the pivot priority:
    documents with higher values are likely to match more documents.

    Each member is first compared with its group's pivot, the member with the highest priority. Those that match
    form a pivot cluster. They are connected through the pivot and need no pairwise comparison, so a group of
    near-duplicates costs one comparison per member. The unmatched members are queries (`asks`) and are compared with
    the group's candidates (`answers`) in tiles of bounded size. Each tile emits only a spanning forest of its matches.

    Large groups first get additional pivots, one per cluster. `compute_bounds` is then used to prune members that
    cannot match anything, or cannot match anything outside their own cluster.
    """
    compare_with_pivots = partial(_compare_with_pivots, documents, similarity)
    roles, edges = compare_with_pivots(
        members.selectExpr("*", "true AS asks", "true AS answers"), F.col("standing")
    )
    grid_members, large_groups = _split_groups_by_size(roles)
    if large_groups is not None:
        reduced, pivot_edges = _reduce_groups_by_pivots(
            large_groups.withColumn("asked", F.col("asks")), compare_with_pivots
        )
        edges = edges.unionByName(pivot_edges)
        # Pivot clusters still need to be compared with each other, so give them a separate group key.
        clustered = reduced.filter("NOT asks").withColumns(
            {"group": F.xxhash64("group"), "asks": F.col("asked")}
        )
        unmatched_grid = _prune_large_groups(
            reduced,
            lambda ids: compute_bounds(ids.withColumn("component_id", F.col("doc_id"))),
        )
        cluster_grid = _prune_large_groups(
            clustered,
            lambda ids: compute_bounds(
                ids.join(find_connected_components(edges), "doc_id")
            ),
        )
        grid_members = grid_members.unionByName(unmatched_grid).unionByName(
            cluster_grid
        )

    replicated = _replicate_to_tiles(grid_members).join(
        documents.rows.select("doc_id", "payload"), "doc_id"
    )
    tiles = replicated.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return edges.unionByName(
        map_batches(tiles, partial(_span_tiles, similarity), "a long, b long")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `doc_id` in the edges (a, b), with the smallest ID in its component as `component_id`.

    Uses randomized graph contraction, as in `graph.components`. Here each task first computes the components of its
    own partition, so a node can merge with any node it is connected to locally and few iterations are needed.
    """
    merges: list[Staged] = []
    remaining = stage(edges.filter("a != b"))
    while True:
        num_partitions = remaining.row_count // EDGES_PER_TASK + 1
        contract = partial(_contract_partition, len(merges))
        local_roots = map_batches(
            remaining.rows.repartition(num_partitions),
            contract,
            "doc_id long, root long, lot long",
        )
        merges.append(
            stage(
                local_roots.groupBy("doc_id").agg(F.min_by("root", "lot").alias("root"))
            )
        )
        # Edges only remain between components that were contracted in different partitions.
        if num_partitions == 1:
            break
        remaining = stage(
            relabel(remaining.rows, merges[-1], "a", "b").filter("a != b").distinct()
        )

    roots = merges.pop()
    for merge in reversed(merges):
        roots = stage(relabel(merge.rows, roots, "root"))
    component_ids = roots.rows.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("count")
    )
    return lookup_with_counts(roots.rows, component_ids, ["root"]).select(
        "doc_id", "component_id"
    )


def _compare_with_pivots(
    documents: Staged, similarity: Similarity, members: DataFrame, merit: Column
) -> tuple[DataFrame, DataFrame]:
    """Compare each group's members with its pivot, the member with the highest `merit`.

    Returns the non-pivot members, with `asks` cleared for those that matched, and the edges (a, b) to the pivot.
    """
    weight = F.sum(
        F.greatest(F.octet_length("payload") / TILE_BYTES, F.lit(1 / TILE_DOCUMENTS))
    )
    doc_stats = documents.rows.groupBy("doc_id").agg(
        F.max("standing").alias("standing"), weight.alias("weight")
    )
    weighted = members.drop("weight", "count").join(doc_stats, "doc_id")
    pivots = weighted.groupBy("group").agg(
        F.max_by("doc_id", merit).alias("pivot"), F.count("*").alias("count")
    )
    with_pivots = stage(
        lookup_with_counts(weighted.drop("standing"), pivots, ["group"]).filter(
            "doc_id != pivot"
        )
    ).rows

    payloads = documents.narrowed("doc_id", "payload")
    pair_ids = with_pivots.select("doc_id", "pivot")
    pairs = pair_ids.repartition("doc_id").distinct().join(payloads.rows, "doc_id")
    pairs = lookup(
        pairs,
        payloads.renamed("pivot", "other"),
        ["pivot"],
        hot_keys=lambda: Salting.of(pair_ids, ["pivot"]),
    )
    compared = with_computed_columns(
        pairs,
        lambda *columns: [similarity.of_pairs(*columns)],
        "near boolean",
        "payload",
        "other",
    )
    matches = stage(compared.filter("near").select("doc_id", "pivot", "near"))

    # Groups of two are fully resolved by the pivot comparison.
    remaining = with_pivots.filter("count > 2").join(
        matches.join_side(), ["doc_id", "pivot"], "left"
    )
    roles = remaining.withColumn("asks", F.expr("asks AND near IS NULL")).drop(
        "pivot", "near", "count"
    )
    return roles, matches.rows.select("doc_id", "pivot").toDF("a", "b")


def _reduce_groups_by_pivots(
    grid_members: DataFrame, compare_with_pivots: Callable
) -> tuple[DataFrame, DataFrame]:
    """Apply `compare_with_pivots` to each group while it remains large and its pivots match enough members.

    Each pivot is the best of a small random sample of query members, so it likely belongs to a cluster if one exists.
    """
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.col("rows") * TILE_DOCUMENTS) < PIVOT_SAMPLE_SIZE
    )
    finished, edges = [], []
    while True:
        remaining, pivot_edges = compare_with_pivots(
            grid_members, F.struct("asks", is_sampled, "standing")
        )
        sizes = remaining.groupBy("group").agg(
            _count_tiles_for_role("asks").alias("rows"), F.count("*").alias("count")
        )
        resized = lookup_with_counts(
            remaining.withColumnRenamed("rows", "before"), sizes, ["group"]
        )
        should_continue = _is_large_group() & (
            F.col("rows") <= F.col("before") * (1 - MIN_PIVOT_MATCH_FRACTION)
        )
        flagged = stage(
            resized.withColumn("goes_on", should_continue).drop("before"),
            going=F.count_if("goes_on"),
        )
        finished.append(flagged.rows.filter("NOT goes_on"))
        edges.append(pivot_edges)
        if not flagged.measures["going"]:
            return reduce(DataFrame.unionByName, finished), reduce(
                DataFrame.unionByName, edges
            )
        grid_members = flagged.rows.filter("goes_on")


def _prune_large_groups(
    members: DataFrame, compute_bounds: SimilarityBounds
) -> DataFrame:
    small_groups, large_groups = _split_groups_by_size(members.select(*_MEMBER_COLUMNS))
    if large_groups is None:
        return small_groups
    pruned, _ = _add_grid_dimensions(
        _prune_members(large_groups.select(*_MEMBER_COLUMNS), compute_bounds)
    )
    return small_groups.unionByName(pruned)


def _split_groups_by_size(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Add grid dimensions and split the members into small groups and large groups (None if there are none)."""
    grid_members, max_tiles = _add_grid_dimensions(members)
    if max_tiles <= FEW_TILES:
        return grid_members, None
    staged = stage(grid_members).rows
    return staged.filter(~_is_large_group()), staged.filter(_is_large_group())


def _is_large_group() -> Column:
    return F.col("rows") * F.col("columns") > FEW_TILES


def _count_tiles_for_role(role: str) -> Column:
    return F.expr(f"ceil(sum(if({role}, weight, 0)))")


def _replicate_to_tiles(grid_members: DataFrame) -> DataFrame:
    """Replicate each member to every `tile` that needs it.

    A group's tiles form a grid. Queries (`asks`) are hashed to its rows, and candidates (`answers`) to its columns.
    """
    row = F.pmod(F.xxhash64("doc_id", F.lit("row")), "rows")
    column = F.pmod(F.xxhash64("doc_id"), "columns")
    row_tiles = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
    column_tiles = F.sequence(
        column, (F.col("rows") - 1) * F.col("columns") + column, F.col("columns")
    )
    tiles = (
        F.when(F.col(role), tile_ids).otherwise(F.array())
        for role, tile_ids in (("asks", row_tiles), ("answers", column_tiles))
    )
    exploded = grid_members.withColumn("tile", F.explode(F.array_union(*tiles)))
    is_tile_query = F.col("asks") & (F.expr("tile div columns") == row)
    return exploded.select("group", "tile", "doc_id", is_tile_query.alias("asks"))


def _add_grid_dimensions(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of groups that need tiles, with grid `rows` and `columns`, and the largest tile count."""
    sizes = members.groupBy("group").agg(
        _count_tiles_for_role("asks").alias("rows"),
        _count_tiles_for_role("answers").alias("columns"),
        F.count("*").alias("count"),
    )
    grids = stage(
        sizes.filter("rows * columns > 0"),
        tiles=F.expr("max(rows * columns)"),
        **count_metrics("count"),
    )
    grid_members = lookup(
        members,
        grids,
        ["group"],
        hot_keys=lambda: Salting.of_counts(grids, ["group"], "count"),
    )
    return grid_members, grids.measures["tiles"] or 0


def _prune_members(members: DataFrame, compute_bounds: SimilarityBounds) -> DataFrame:
    """Clear a member's role flag if the size bounds rule out a match with every member in the opposite role."""
    with_bounds = stage(
        members.join(compute_bounds(members.select("doc_id").distinct()), "doc_id")
    ).rows
    group_bounds = with_bounds.groupBy("group").agg(
        *(
            F.expr(f"min(if({role}, size, NULL)) AS least_that_{role}")
            for role in ("asks", "answers")
        ),
        *(
            F.expr(f"max(if({role}, reach, NULL)) AS reach_that_{role}")
            for role in ("asks", "answers")
        ),
        F.count("*").alias("count"),
    )
    roles = {
        role: F.expr(
            f"{role} AND reach >= least_that_{other} AND size <= reach_that_{other}"
        )
        for role, other in (("asks", "answers"), ("answers", "asks"))
    }
    return (
        lookup_with_counts(with_bounds, group_bounds, ["group"])
        .withColumns(roles)
        .select(members.columns)
    )


def _span_tiles(similarity: Similarity, batches: Batches) -> Iterator[Columns]:
    edges = set()
    for tile in iter_sorted_groups(batches, ["group", "tile"]):
        ids = tile["doc_id"].to_numpy()
        query_indices = np.flatnonzero(tile["asks"].to_numpy(zero_copy_only=False))
        query_rows, match_indices = np.nonzero(
            similarity.of_tile(tile["payload"], query_indices)
        )
        roots = ids[
            _find_component_roots(len(ids), query_indices[query_rows], match_indices)
        ]
        edges.update(zip(ids[ids != roots].tolist(), roots[ids != roots].tolist()))
        if len(edges) >= 10_000:
            yield np.array(list(edges)).T
            edges.clear()
    yield np.array(list(edges), np.int64).reshape(-1, 2).T


def _contract_partition(iteration: int, batches: Batches) -> Iterator[Columns]:
    """Map each node in a partition's edges to the node with the lowest random rank in its local component."""
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]).ravel()
        for batch in batches
    ]
    if endpoints:
        ids = np.concatenate(endpoints)
        ranks = combine_hashes(ids.view(np.uint64), iteration).view(np.int64)
        ranks, first_indices, nodes = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        roots = _find_component_roots(len(ranks), nodes[0::2], nodes[1::2])
        yield ids[first_indices], ids[first_indices][roots], ranks[roots]


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each of `size` nodes to the smallest node reachable via edges (a, b), using hooking and pointer jumping."""
    roots = np.arange(size)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots
