"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.times import time_bucket, utc
from clickrefine.operators.running import TIME_SLICE, running_aggregates
from clickrefine.scratch import Staged, stage

# A key is hot if it has more than HOT_KEY_ROW_THRESHOLD rows and more than 1/MAX_HOT_KEYS of all rows.
HOT_KEY_ROW_THRESHOLD = 100_000
MAX_HOT_KEYS = 1000
SALT_BUCKETS = 512

# Maximum Bloom filter size in 64-bit words. At 8 keys per word the filter rejects 97% of non-matching keys.
# Beyond 32 keys per word, its false positive rate is too high to be useful.
BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class Salting:
    """Salts both sides of a shuffle join to distribute the fact rows of each hot key across many tasks.

    The salt is derived from a fact row's input partition id. Unlike a random salt it is deterministic across
    task retries, and unlike a row hash it separates identical rows.
    """

    keys: Sequence[str]
    hot_hashes: Sequence[int]

    @classmethod
    def of(cls, facts: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect the hot keys of `facts` in one pass, using a frequent-items sketch."""
        return cls.with_total(facts, keys)[0]

    @classmethod
    def with_total(cls, facts: DataFrame, keys: Sequence[str]) -> tuple["Salting", int]:
        """Detect hot keys like `of`, and also return the row count of `facts` from the same pass."""
        hashes = facts.select(F.xxhash64(*keys).alias("key"))
        top_keys, total = hashes.agg(
            F.expr(f"approx_top_k(key, {MAX_HOT_KEYS})"), F.count("*")
        ).first()
        return (
            cls(
                keys,
                [
                    key
                    for key, count in top_keys
                    if count > max(HOT_KEY_ROW_THRESHOLD, total / MAX_HOT_KEYS)
                ],
            ),
            total,
        )

    @classmethod
    def of_counts(
        cls, counts: Staged, keys: Sequence[str], count_col: str
    ) -> "Salting":
        """Detect hot keys from the per-key counts in `count_col`. `counts` must be staged with `count_metrics`."""
        threshold = max(
            HOT_KEY_ROW_THRESHOLD, (counts.measures["total"] or 0) / MAX_HOT_KEYS
        )
        hot_hashes = counts.rows.filter(F.col(count_col) > threshold).select(
            F.xxhash64(*keys)
        )
        return cls(
            keys,
            (
                [row[0] for row in hot_hashes.collect()]
                if (counts.measures["greatest"] or 0) > threshold
                else []
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, "_salt"] if self.hot_hashes else list(self.keys)

    def spread(self, facts: DataFrame, by: Column | None = None) -> DataFrame:
        """Assign a salt to each fact row. If the numeric column `by` is given, equal values get the same salt."""
        if not self.hot_hashes:
            return facts
        salt_source = F.spark_partition_id() if by is None else by
        return facts.withColumn("_salt", F.pmod(salt_source, self._salts()).cast("int"))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row once per salt value of its key."""
        if not self.hot_hashes:
            return dimension
        return dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts() - 1))
        )

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.hot_hashes))

    def _salts(self) -> Column:
        return F.when(self.is_hot(), SALT_BUCKETS).otherwise(1)


def count_metrics(count_col: str) -> dict[str, Column]:
    return {"total": F.sum(count_col), "greatest": F.max(count_col)}


def lookup(
    facts: DataFrame,
    dimension: DataFrame | Staged,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_keys: Callable[[], Salting] | None = None,
    rarely_found: bool = False,
) -> DataFrame:
    """Join `facts`, which may be skewed, to a `dimension` with few rows per key.

    The dimension is broadcast if its measured size allows. Otherwise the hot keys of the facts are salted.
    Detecting them takes an extra pass over the facts, unless the `hot_keys` callback supplies them. `how` can be any
    join type that drops unmatched dimension rows. The join keys must have the same types on both sides.

    Set `rarely_found` for an inner or semi join with a low match rate to apply a Bloom filter before the shuffle.
    """
    staged = dimension if isinstance(dimension, Staged) else stage(dimension)
    if staged.fits_broadcast:
        return facts.join(F.broadcast(staged.rows), list(keys), how)
    salting = hot_keys() if hot_keys else Salting.of(facts, keys)
    if rarely_found and how in ("inner", "left_semi"):
        facts = _apply_bloom_filter(facts, staged, keys)
    join_keys = replace(salting, keys=keys).join_keys
    joined = salting.spread(facts).join(salting.replicate(staged.rows), join_keys, how)
    return joined.drop("_salt") if salting.hot_hashes else joined


def lookup_with_counts(
    facts: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rarely_found: bool = False,
) -> DataFrame:
    """Run `lookup` against an aggregate of `facts`, using the aggregate's `count` column to detect hot keys."""
    staged = stage(counts, **count_metrics("count"))
    hot_keys = partial(Salting.of_counts, staged, keys, "count")
    return lookup(
        facts, staged, keys, how, hot_keys=hot_keys, rarely_found=rarely_found
    )


def _apply_bloom_filter(
    facts: DataFrame, dimension: Staged, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `facts` with a blocked Bloom filter (one-word blocks) of the `dimension` keys, allowing false positives."""
    if dimension.row_count > 32 * BLOOM_FILTER_WORDS:
        return facts
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_idx = F.expr(
        f"({hash_sql} >>> 24) % {min(dimension.row_count // 8 + 1, BLOOM_FILTER_WORDS)}"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = dimension.rows.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseOR(bitmask) == F.col("_bits")
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    strict: bool = False,
    slice_width: timedelta = TIME_SLICE,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    `forward` matches the earliest right row at or after it instead, and `strict` excludes equal timestamps.
    Unmatched left rows get nulls. Ties between right rows are broken by the greatest values in the remaining
    columns. The two sides must not share any column names other than the keys.

    Instead of a range join, the distinct timestamps of both sides are unioned and scanned once, in time slices.
    """
    value_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    candidates = right.filter(F.col(right_time).isNotNull()).withColumn(
        left_time, F.col(right_time)
    )
    timeline = candidates.unionByName(
        left.select(*keys, left_time), allowMissingColumns=True
    ).distinct()

    # A forward join is a backward join with the time order reversed.
    sort_key = F.col(left_time)
    slice_no = time_bucket(F.col(left_time), slice_width)
    if forward:
        sort_key = utc("1970-01-01") - sort_key
        slice_no = -slice_no
    is_left = F.col(right_time).isNull()
    forward_filled = running_aggregates(
        timeline.select(
            *keys,
            left_time,
            is_left.alias("_asks"),
            F.when(~is_left, F.struct(sort_key, *value_cols)).alias("_match"),
        ),
        keys,
        slice_no=slice_no,
        order=[sort_key, F.desc("_asks") if strict else "_asks"],
        totals={"_match": F.max},
    )
    matches = forward_filled.filter("_asks AND _match IS NOT NULL").select(
        *keys, left_time, *(f"_match.{name}" for name in value_cols)
    )
    return lookup(left, matches, [*keys, left_time], "left").select(
        *left.columns, *value_cols
    )
