import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickrefine.graph import shop
from clickrefine.graph.communities import find_communities
from clickrefine.graph.components import connected_components
from clickrefine.graph.walks import compute_absorption_probabilities, compute_page_rank
from tests.builders import at, make_df, make_silver_df
from tests.comparison import count_shuffles

VIEW_TRANSITIONS_SQL = """
    SELECT product_id AS source, category_id,
           lead(product_id, 1, product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS target
    FROM refined WHERE kind = 'view' AND user_session <> ''
"""


def collect_node_groups(df, group_col):
    return sorted(
        row[1]
        for row in df.groupBy(group_col)
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )


def exact_page_rank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def modularity(edges, community_by_node):
    src_labels = edges.source.map(community_by_node)
    dst_labels = edges.target.map(community_by_node)
    return (src_labels == dst_labels).mean() - (
        pd.concat([src_labels, dst_labels]).value_counts(normalize=True) ** 2
    ).sum()


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(500, n) for n in range(501, 540)]
        + [(-1, -2), (-2, -1), (900, 900)]
    )
    components = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_node_groups(components, "component") == [
        [-2, -1],
        list(range(121)),
        list(range(500, 540)),
    ]


def test_hub_connected_to_all_nodes_does_not_merge_communities(spark):
    cliques = [list(range(start, start + 12)) for start in range(0, 72, 12)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)] + [
        (99, n, 8) for n in range(72)
    ]
    result = find_communities(
        make_df(spark, "a bigint, b bigint, weight bigint", edges)
    )
    groups = collect_node_groups(result, "community")
    unit_edges = pd.DataFrame(
        [pair for *pair, weight in edges for _ in range(weight)],
        columns=["source", "target"],
    )
    communities = dict(result.select("node", "community").collect())
    assert modularity(unit_edges, communities) >= modularity(
        unit_edges, lambda node: node // 12
    )
    assert all(any(set(clique) <= set(group) for group in groups) for clique in cliques)


def test_single_community_can_contain_most_edges(spark):
    rng = random.Random(2)
    community_starts = rng.choices(range(0, 200, 40), [6, 1, 1, 1, 1], k=6000)
    edges = [
        (*rng.sample(range(start, start + 40), 2), 1) for start in community_starts
    ]
    result = find_communities(
        make_df(spark, "a bigint, b bigint, weight bigint", edges)
    )
    assert collect_node_groups(result, "community") == [
        list(range(start, start + 40)) for start in range(0, 200, 40)
    ]


def test_absorption_probabilities_in_large_markov_chain_with_nearly_closed_cycle(spark):
    rng, num_nodes = random.Random(4), 2500
    transitions = [(0, 1, 1.0), (1, 0, 0.9996)]
    transitions += [
        (node, rng.choice([0, rng.randrange(num_nodes)]), 0.15)
        for node in [*range(2, num_nodes)] * 5
    ]
    direct_probs = [0.0, 0.0004, *(rng.random() / 4 for _ in range(2, num_nodes))]
    coefficients = np.eye(num_nodes)
    for node, next_node, prob in transitions:
        coefficients[node, next_node] -= prob
    result = compute_absorption_probabilities(
        make_df(spark, "node bigint, value double", enumerate(direct_probs)),
        make_df(spark, "node bigint, next_node bigint, chance double", transitions),
    )
    assert dict(result.collect()) == pytest.approx(
        dict(enumerate(np.linalg.solve(coefficients, direct_probs))), rel=1e-9
    )


@pytest.mark.parametrize(
    "job",
    [
        shop.user_groups,
        shop.central_products,
        shop.browsing_communities,
        shop.purchase_chances,
    ],
)
def test_empty_input_returns_no_rows(spark, job):
    assert job(make_silver_df(spark, [])).collect() == []


def test_page_rank_does_not_broadcast_scores_for_large_graphs(spark, written_plans):
    num_nodes = 40_000
    ring_edges = spark.range(num_nodes).selectExpr(
        "id AS source", f"(id + 1) % {num_nodes} AS target", "1 AS weight"
    )
    scores = compute_page_rank(spark.range(num_nodes).toDF("node"), ring_edges)
    assert tuple(scores.agg(F.min("score"), F.max("score")).first()) == pytest.approx(
        (1 / num_nodes, 1 / num_nodes)
    )
    assert count_shuffles("value", written_plans, "BroadcastExchange") == 0
