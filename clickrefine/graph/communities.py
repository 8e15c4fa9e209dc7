"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.graph.components import relabel
from clickrefine.graph.resident import choose_join_strategy, resident
from clickrefine.operators.joins import Salting
from clickrefine.scratch import Staged, stage

# Fraction of nodes with a positive gain that move per iteration. If all moved, two could swap communities forever.
MOVE_FRACTION = 0.8


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return each `node` of the undirected edges (a, b, weight) with its weighted `degree` and `community`.

    Nodes move between communities until their total estimated modularity gain is at most `tolerance`.
    Each community is then contracted into a single node, and the process repeats until modularity stops improving.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )
    graph = _merge_parallel_edges(bidirectional_edges)
    result = singletons = _init_singleton_communities(graph)
    while graph.row_count and (
        assignments := _move_nodes(graph, singletons, tolerance)
    ):
        mapping = assignments.narrowed("node", "community")
        result = result.bounding(relabel(result.rows, mapping, "community"))
        graph = _merge_parallel_edges(relabel(graph.rows, mapping, "node", "neighbour"))
        singletons = _init_singleton_communities(graph)
    return result.rows


def _merge_parallel_edges(edges: DataFrame) -> Staged:
    return stage(
        edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight")),
        total=F.sum("weight"),
    )


def _init_singleton_communities(graph: Staged) -> Staged:
    return stage(
        graph.rows.groupBy("node").agg(
            F.col("node").alias("community"), F.sum("weight").alias("degree")
        )
    )


def _move_nodes(graph: Staged, assignments: Staged, tolerance: float) -> Staged | None:
    """Run one local moving phase and return the new assignments, or None if modularity did not improve.

    Moves that improve modularity individually can reduce it when combined. An iteration is therefore accepted only
    if the measured modularity increases. Otherwise it is retried with half as many nodes, down to the single node
    with the highest gain (the `keenest` metric).
    """
    total_weight = graph.measures["total"]
    join_strategy = choose_join_strategy(assignments)
    # Two zero-weight self-loops per node make its current and initial communities candidates.
    self_loops = assignments.rows.selectExpr(
        "node",
        "node AS neighbour",
        "0 AS weight",
        "explode(array(false, true)) AS homeward",
    )
    edges = (
        graph.rows.filter(F.col("node") != F.col("neighbour"))
        .withColumn("homeward", F.lit(False))
        .unionByName(self_loops)
    )
    salting = Salting.of(graph.rows, ["node"])

    with resident(edges, "neighbour", assignments) as join_edges:

        def evaluate_assignments(df: DataFrame) -> Staged:
            max_gain_node = F.max_by("node", F.struct("gain", "node"))
            moves = _find_best_moves(
                join_edges,
                _add_community_volumes(df, join_strategy),
                salting,
                float(total_weight),
                join_strategy,
            )
            return stage(
                moves,
                modularity=F.sum("fit") / 2,
                promise=F.sum("gain"),
                keenest=max_gain_node,
            )

        initial = best = evaluate_assignments(assignments.rows)
        move_fraction, iterations = MOVE_FRACTION, count()
        while (
            best.measures["promise"] > tolerance
            and move_fraction * best.row_count > 0.01
        ):
            candidate = evaluate_assignments(
                _apply_moves(
                    best, total_weight, move_fraction, next(iterations), join_strategy
                )
            )
            if candidate.measures["modularity"] > best.measures["modularity"] + 1e-12:
                best, move_fraction = candidate, min(2 * move_fraction, MOVE_FRACTION)
            else:
                move_fraction /= 2
    return None if best is initial else best


def _apply_moves(
    moves: Staged,
    total_weight: int,
    move_fraction: float,
    iteration: int,
    join_strategy: str,
) -> DataFrame:
    """Apply the best move for a hash-sampled `move_fraction` of the nodes and return the new assignments.

    The gain from joining a community decreases as it grows. If more nodes target a community than would benefit
    from joining it, as happens around a high-degree hub, their move probability is reduced proportionally.
    """
    incoming_volume = F.sum(F.when(F.col("gain") > 0, F.col("degree"))).alias("drawn")
    incoming_by_community = (
        moves.rows.groupBy("option").agg(incoming_volume).hint(join_strategy)
    )
    volume_headroom = F.col("gain") * float(total_weight) ** 2 / (2 * F.col("degree"))
    move_probability = move_fraction * F.least(
        F.lit(1.0), (volume_headroom / 2 + F.col("degree")) / F.col("drawn")
    )
    uniform_hash = F.xxhash64("node", F.lit(iteration)) / 2.0**64 + 0.5
    should_move = (F.col("gain") > 0) & (uniform_hash < move_probability) | (
        F.col("node") == moves.measures["keenest"]
    )
    community = F.when(should_move, F.col("option")).otherwise(F.col("community"))
    return moves.rows.join(incoming_by_community, "option").select(
        "node", community.alias("community"), "degree"
    )


def _add_community_volumes(assignments: DataFrame, join_strategy: str) -> DataFrame:
    """Add the `volume` and `size` of each node's current community and of its initial community (`home_*`)."""
    community_stats = assignments.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    initial_community_stats = community_stats.toDF("node", "home_volume", "home_size")
    joined = assignments.join(community_stats.hint(join_strategy), "community").join(
        initial_community_stats.hint(join_strategy), "node", "left"
    )
    return stage(joined.fillna(0, ["home_volume", "home_size"])).rows


def _find_best_moves(
    join_edges: Callable[[DataFrame], DataFrame],
    assignments: DataFrame,
    salting: Salting,
    total_weight: float,
    join_strategy: str,
) -> DataFrame:
    """Return each node's modularity contribution (`fit`), best candidate community (`option`) and `gain` from moving.

    Half the sum of `fit` differs from the modularity by a constant. A node's initial community is always a
    candidate, even if it is empty. Between two singleton communities, only the smaller may join the other.

    Edges are joined to their neighbour's community statistics without being moved, then shuffled once by node.
    """
    candidate_edges = join_edges(
        assignments.withColumnRenamed("node", "neighbour").drop("degree")
    ).selectExpr(
        "node",
        "weight",
        "if(homeward, node, community) AS option",
        "if(homeward, home_volume, volume) AS option_volume",
        "if(homeward, home_size, size) = 1 AS option_is_lone",
    )
    candidate_weights = (
        salting.spread(candidate_edges, by=F.xxhash64("option"))
        .repartition(*salting.join_keys)
        .groupBy(*salting.join_keys, "option", "option_volume", "option_is_lone")
        .agg(F.sum("weight").alias("weight"))
    )
    replicated_assignments = salting.replicate(
        assignments.select("node", "community", "degree", "volume")
    )
    candidates = candidate_weights.join(
        replicated_assignments.hint(join_strategy), salting.join_keys
    )

    is_current_community = F.col("option") == F.col("community")
    volume_excluding_node = F.col("option_volume") - F.when(
        is_current_community, F.col("degree")
    ).otherwise(0)
    both_singletons = F.expr("volume = degree AND option_is_lone")
    return (
        candidates.filter(
            ~both_singletons | F.expr("(option_volume, option) >= (volume, community)")
        )
        .withColumn(
            "fit",
            2
            / total_weight
            * (
                F.col("weight")
                - F.col("degree") * (volume_excluding_node / total_weight)
            ),
        )
        .groupBy("node", "community", "degree")
        .agg(
            F.max(F.when(is_current_community, F.col("fit"))).alias("fit"),
            F.max_by("option", F.struct("fit", is_current_community, "option")).alias(
                "option"
            ),
            (F.max("fit") - F.max(F.when(is_current_community, F.col("fit")))).alias(
                "gain"
            ),
        )
    )
