"""Edge caching for iterative algorithms, so updated node values can be joined without reshuffling the edges."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from clickrefine.operators.joins import Salting
from clickrefine.scratch import Staged

# Keep this threshold low: broadcasts go through the driver, and iterative algorithms repeat them dozens of times.
ITERATIVE_BROADCAST_BYTES = 1024 * 1024
EDGES_PER_TASK = 8_000_000


def choose_join_strategy(nodes: Staged) -> str:
    """Return the join hint for a DataFrame the size of `nodes` that is joined in every iteration."""
    return (
        "broadcast"
        if nodes.fits_broadcast and nodes.size_bytes <= ITERATIVE_BROADCAST_BYTES
        else "shuffle_hash"
    )


@contextmanager
def resident(
    links: DataFrame, key: str, nodes: Staged
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache `links` and yield a function that joins them on `key` to a DataFrame of node values.

    The node values are broadcast if the measured size of `nodes` allows it. Otherwise the edges are partitioned
    once by the join key, with hot keys salted, and the node values are co-partitioned with them. Using a few large
    partitions makes map-side aggregation more effective.
    """
    join_strategy, salting = choose_join_strategy(nodes), Salting([key], hot_hashes=[])
    if join_strategy != "broadcast":
        salting, edge_count = Salting.with_total(links, [key])
        num_partitions = max(
            links.sparkSession.sparkContext.defaultParallelism,
            math.ceil(edge_count / EDGES_PER_TASK),
        )
        links = salting.spread(links).repartition(num_partitions, *salting.join_keys)

    def join_edges(df: DataFrame) -> DataFrame:
        if join_strategy != "broadcast":
            # If the node values had more partitions than the edges, Spark would reshuffle the edges to match.
            df = salting.replicate(df).repartition(num_partitions, *salting.join_keys)
        return links.join(df.hint(join_strategy), salting.join_keys).drop("_salt")

    links.persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        links.count()
        yield join_edges
    finally:
        links.unpersist()
