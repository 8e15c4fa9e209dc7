"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.operators.joins import lookup
from clickrefine.scratch import Staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (a, b) with the representative node of its `component`.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of topology, so even a long chain takes
    a logarithmic number of iterations, and the edge count never grows. Self-loops are ignored.
    """
    contractions: list[Staged] = []
    remaining_edges = _deduplicate_edges(edges)
    while remaining_edges.row_count:
        candidates = remaining_edges.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
        )
        candidate_hash = F.xxhash64(F.lit(len(contractions)), "candidate")
        representatives = candidates.groupBy("node").agg(
            F.min_by("candidate", candidate_hash).alias("component")
        )
        contractions.append(remaining_edges.bounding(representatives, factor=2))
        remaining_edges = _deduplicate_edges(
            relabel(remaining_edges.rows, contractions[-1], "a", "b")
        )

    if not contractions:
        return remaining_edges.rows.toDF("node", "component")
    # Compose the mappings in reverse, smallest first, so each join is only as large as the graph at that iteration.
    components = contractions.pop()
    for contraction in reversed(contractions):
        components = contraction.bounding(
            relabel(contraction.rows, components, "component")
        )
    return components.rows


def relabel(df: DataFrame, mapping: Staged, *columns: str) -> DataFrame:
    """Replace values in `columns` using `mapping`, a lookup table of (old, new). Unmapped values are unchanged."""
    for column in columns:
        joined = lookup(df, mapping.renamed(column, "_new"), [column], "left")
        df = joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
    return df


def _deduplicate_edges(edges: DataFrame) -> Staged:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.filter(F.col("a") != F.col("b")).distinct())
