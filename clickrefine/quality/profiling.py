"""Data profiling for the raw table. Both valid and invalid rows are included."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickrefine.functions.events import session_key
from clickrefine.operators.copies import aggregate_duplicates
from clickrefine.operators.joins import lookup
from clickrefine.schema import RAW_COLUMNS

# Each rule is a functional dependency: an ID (first column) must map to a single value (second column).
CATALOG_RULES = {
    "category_code": ("category_id", "category_code"),
    "product_category": ("product_id", "category_id"),
    "product_brand": ("product_id", "brand"),
}
DRIFT_COLUMNS = ("event_type", "category_code", "brand")


def column_profile(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Profile each column: null count, exact distinct count, top value frequency and string length statistics.

    Each column is aggregated separately. On columnar files this reads no more data than a single pass
    over all columns, and it keeps the shuffled rows narrow.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, name) for name in columns)
    )


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    value, frequency = F.col("value"), F.col("count")
    empty_count, max_length = F.lit(None), F.lit(None)
    if isinstance(df.schema[name].dataType, StringType):
        empty_count = F.zeroifnull(F.sum(F.when(value == "", frequency)))
        max_length = F.zeroifnull(F.max(F.length(value)))
    frequencies = df.groupBy(F.col(name).alias("value")).count()
    return frequencies.agg(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(frequency)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.zeroifnull(F.max(F.when(value.isNotNull(), frequency))).alias("top_count"),
        empty_count.cast("long").alias("empty_count"),
        max_length.cast("int").alias("max_length"),
    )


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate events, adding each event's occurrence count and the first and last load that contained it."""
    load_aggregates = F.min("load_no").alias("first_load"), F.max("load_no").alias(
        "last_load"
    )
    return aggregate_duplicates(
        raw, RAW_COLUMNS, F.count("*").alias("copies"), *load_aggregates
    )


def conflicting_attributes(raw: DataFrame) -> DataFrame:
    """Return the IDs that violate `CATALOG_RULES`, each with its most frequent value (smallest string on ties)."""
    rule_structs = [
        F.expr(
            f"struct('{check}' AS check_name, {key} AS entity_id, string({value}) AS value)"
        )
        for check, (key, value) in CATALOG_RULES.items()
    ]
    value_counts = (
        raw.groupBy(*sorted({name for rule in CATALOG_RULES.values() for name in rule}))
        .count()
        .select(F.inline(F.array(*rule_structs)), "count")
        .filter(F.col("entity_id").isNotNull() & (F.col("value") != ""))
        .groupBy("check_name", "entity_id", "value")
        .agg(F.sum("count").alias("rows"))
    )
    entity_stats = value_counts.groupBy("check_name", "entity_id").agg(
        F.count("*").alias("variants"),
        F.sum("rows").alias("row_count"),
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("top_value"),
        F.max("rows").alias("top_rows"),
    )
    return entity_stats.filter(F.col("variants") > 1)


def distribution_drift(
    raw: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compare consecutive loads per string column: total variation distance and counts of new and lost values."""
    # This unpartitioned window processes only one row per load.
    load_window = Window.orderBy("load_no")
    loads = (
        raw.groupBy("load_no")
        .agg(F.count("*").alias("load_rows"))
        .withColumns(
            {
                "previous": F.lag("load_no").over(load_window),
                "next": F.lead("load_no").over(load_window),
            }
        )
    )
    unpivoted = raw.unpivot("load_no", list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Emit each load's relative frequencies twice, to compare them with both the previous and the next load.
    frequencies = lookup(value_counts, loads, ["load_no"]).selectExpr(
        "column_name",
        "value",
        "stack(2, load_no, previous, count / load_rows, 0d, next, load_no, 0d, count / load_rows)"
        " AS (load_no, previous_load, now, before)",
    )
    return (
        frequencies.dropna(subset=["load_no", "previous_load"])
        .groupBy("load_no", "column_name", "previous_load", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("load_no", "column_name", "previous_load")
        .agg(
            F.least(F.sum(F.abs(F.col("now") - F.col("before"))) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("lost_values"),
        )
    )


def hot_keys(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the sessions, users and products with at least `min_share` of the rows, using single-pass top-k sketches.

    Keys down to 75% of that threshold may also be returned. A sketch with m counters has an error below
    4/m of the row count, and m is chosen to keep that below 20% of `min_share`.
    """
    keys = {
        "user_session": session_key(),
        "user_id": F.coalesce("user_id", F.lit(0)),
        "product_id": F.coalesce("product_id", F.lit(0)),
    }
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    sketches = raw.agg(
        F.count("*").alias("total_rows"),
        *(
            F.call_function("approx_top_k", key, top_k, max_items_tracked)
            .cast("array<struct<key_value: string, estimated_rows: bigint>>")
            .alias(name)
            for name, key in keys.items()
        ),
    )
    return (
        sketches.unpivot("total_rows", list(keys), "column_name", "top")
        .select("column_name", F.inline("top"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
