"""Item co-occurrence counts, computed without exploding each basket into one row per pair.

Baskets are shuffled to each of their items as arrays and summed into one sparse row of counts per item: the
"stripes" pattern from Lin and Dyer, Data-Intensive Text Processing with MapReduce (2010).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.operators.joins import Salting, count_metrics, lookup
from clickrefine.operators.ranking import top_per_group
from clickrefine.scratch import Staged, stage

# Large baskets are split into stripes of at most this many items, which bounds the size of an Arrow batch.
STRIPE_ITEMS = 256


def count_cooccurrences(
    baskets: DataFrame,
    min_shared: int = 1,
    top: int | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Return exact basket counts for each (`item`, `other`) pair: `shared`, `item_baskets` and `other_baskets`.

    `baskets` must have an `items` column of distinct bigint ids. Pairs are returned in both directions, or only
    with the smaller id first if `ascending`. If `top` is set, each item keeps only that many of its most frequent
    pairs (ties broken by smaller id), ranked in `rank_no`.

    An item whose stripes all fall in one Arrow batch has final counts there and is pruned to `top` immediately.
    Hot items, which span several tasks, and the first and last item of each batch may only have partial counts,
    so these are emitted unpruned and summed by Spark.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["stripe"].value_lengths().to_numpy()
            items, first_idx, row_idx = np.unique(
                batch["item"].to_numpy(), return_index=True, return_inverse=True
            )
            others, column_idx = np.unique(
                batch["stripe"].flatten().to_numpy(), return_inverse=True
            )
            cells, cell_idx = np.unique(
                np.repeat(row_idx, lengths) * len(others) + column_idx,
                return_inverse=True,
            )
            shared = np.bincount(
                cell_idx, np.repeat(batch["copies"].to_numpy(), lengths)
            ).astype(np.int64)
            row, column = np.divmod(cells, len(others))

            is_hot = batch["is_hot"].to_numpy(zero_copy_only=False)[first_idx]
            is_partial = (row == 0) | (row == len(items) - 1) | is_hot[row]
            keep = np.flatnonzero(
                (items[row] != others[column]) & (is_partial | (shared >= min_shared))
            )
            if top is not None:
                keep = keep[np.lexsort((-shared[keep], row[keep]))]
                rank = np.arange(len(keep)) - np.searchsorted(row[keep], row[keep])
                keep = keep[is_partial[keep] | (rank < top)]
            yield pa.record_batch(
                {
                    "item": items[row[keep]],
                    "other": others[column[keep]],
                    "shared": shared[keep],
                }
            )

    basket_items = baskets.select(
        F.explode("items").alias("item"), F.size("items").alias("partners")
    )
    item_counts = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.sum("partners").alias("work")
    )
    item_stats = stage(item_counts, **count_metrics("work"))
    salting = Salting.of_counts(item_stats, ["item"], "work")
    pair_counts = (
        salting.spread(build_stripes(baskets, item_stats, min_shared, ascending))
        .repartition(*salting.join_keys)
        .select("item", "stripe", "copies", salting.is_hot().alias("is_hot"))
        .sortWithinPartitions("item")
        .mapInArrow(count_pairs, "item bigint, other bigint, shared bigint")
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    pairs = (
        pair_counts
        if top is None
        else top_per_group(pair_counts, ["item"], [F.desc("shared"), "other"], top)
    )
    if not item_stats.fits_broadcast:
        # Stage the pairs so that hot key detection does not recompute them for each join.
        pairs = stage(pairs).rows
    for side in ("item", "other"):
        basket_counts = item_stats.narrowed("item", "baskets").renamed(
            side, f"{side}_baskets"
        )
        pairs = lookup(pairs, basket_counts, [side]).select(
            *pairs.columns, f"{side}_baskets"
        )
    return pairs


def build_stripes(
    baskets: DataFrame, item_stats: Staged, min_shared: int, ascending: bool
) -> DataFrame:
    """Return (item, stripe, copies) rows for each item in each basket. `item_stats` holds the `baskets` count per item.

    Items in fewer than `min_shared` baskets cannot reach that co-occurrence count, so they are pruned first.
    Identical baskets are then deduplicated, with their count in `copies`.
    """
    if min_shared > 1:
        with_ids = stage(
            baskets.filter(F.size("items") > 1).withColumn(
                "basket", F.monotonically_increasing_id()
            )
        )
        frequent = item_stats.bounding(
            item_stats.rows.filter(F.col("baskets") >= min_shared).select("item")
        )
        basket_items = with_ids.rows.select("basket", F.explode("items").alias("item"))
        baskets = (
            lookup(basket_items, frequent, ["item"])
            .groupBy("basket")
            .agg(F.collect_list("item").alias("items"))
        )
    distinct_baskets = (
        baskets.filter(F.size("items") > 1)
        .groupBy(F.sort_array("items").alias("items"))
        .count()
    )
    stripes = (
        distinct_baskets.withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.size("items") - 1, F.lit(STRIPE_ITEMS))),
        )
        .withColumn("stripe", F.slice("items", F.col("start") + 1, STRIPE_ITEMS))
        .select(
            F.posexplode("items").alias("place", "item"),
            "start",
            "stripe",
            F.col("count").alias("copies"),
        )
    )
    if ascending:
        following_items = F.slice(
            "stripe",
            F.greatest(F.col("place") - F.col("start") + 2, F.lit(1)),
            STRIPE_ITEMS,
        )
        stripes = stripes.filter("place + 1 < start + size(stripe)").withColumn(
            "stripe", following_items
        )
    return stripes.select("item", "stripe", "copies")
