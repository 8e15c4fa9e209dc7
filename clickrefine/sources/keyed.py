"""Merge-on-read tables with one row per key, updated by appending changed rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from clickrefine.operators.ranking import top_per_group
from clickrefine.operators.running import Aggregate
from clickrefine.schema import extend_schema
from clickrefine.scratch import Staged, stage
from clickrefine.sources.tables import ParquetTable

# A table must be read with the same shard count it was written with.
HASH_SHARDS = 32
# Compact a shard once it spans this many writes, which caps the number of versions per key.
FOLD_AFTER = 16


def hash_shard(keys: Sequence[str], num_shards: int = HASH_SHARDS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards))


class KeyedTable:
    """A Parquet changelog whose reads return the latest version of each key.

    Rows are partitioned by `shard` and sorted by key. The shard is a function of the key, by default its hash.
    Each batch commits atomically, and reads, writes and compacts only the affected shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        shard: Column | None = None,
    ):
        schema = StructType.fromDDL(columns)
        self.columns = schema.names
        self.keys = list(keys)
        self._shard = hash_shard(keys) if shard is None else shard
        log_schema = extend_schema(schema, _version=LongType(), _deleted=BooleanType())
        self._log = ParquetTable(spark, path, log_schema, ["shard"], self._arranged)

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this label has already been applied."""
        return self._log.has_batch(batch)

    def last_batch(self) -> str:
        """Return the batch label of the latest upsert. At most one compaction can have followed it."""
        recent_commits = self._log.history(since=self._log.version() - 2)
        return next(
            (
                commit.batch
                for commit in reversed(recent_commits)
                if commit.mode == "append"
            ),
            "",
        )

    def read(self) -> DataFrame:
        return self._latest(self._log.read())

    def read_matching(
        self, lookup: Staged, join_keys: Sequence[str], shards: Column | None = None
    ) -> DataFrame:
        """Return the rows that match a row of `lookup` on the key columns `join_keys`.

        Only each lookup row's own shard is scanned or, if given, the `shards` array computed from that row.
        """
        if not self._log.exists():
            return self.read()
        shards_df = lookup.rows.select(
            self._shard if shards is None else F.explode(shards)
        ).distinct()
        changes_df = self._log.read_partitions([row[0] for row in shards_df.collect()])
        return self._latest(
            changes_df.join(lookup.join_side(), list(join_keys), "left_semi")
        )

    def upsert(
        self, rows: DataFrame, batch: str = "", delete_where: Column | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key. Rows matching `delete_where` delete their key."""
        is_deleted = F.lit(False) if delete_where is None else delete_where
        self._log.append(self._versioned(rows, is_deleted), batch)
        if to_compact := [
            shard
            for shard, count in self._log.writes_by_partition().items()
            if count >= FOLD_AFTER
        ]:
            latest_df = self._latest(self._log.read_partitions(to_compact))
            self._log.replace_partitions(
                to_compact, self._versioned(latest_df, F.lit(False))
            )

    def accumulate(
        self, rows: DataFrame, totals: Mapping[str, Aggregate], batch: str = ""
    ) -> None:
        """Merge `rows` into the stored row for each key, combining each column with its aggregate in `totals`."""
        aggregates = [agg_func(name).alias(name) for name, agg_func in totals.items()]
        changes = stage(rows.groupBy(*self.keys).agg(*aggregates))
        combined_df = changes.rows.unionByName(self.read_matching(changes, self.keys))
        self.upsert(combined_df.groupBy(*self.keys).agg(*aggregates), batch)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        sharded_df = rows.withColumn("shard", self._shard).hint("rebalance", "shard")
        return sharded_df.sortWithinPartitions("shard", *self.keys)

    def _versioned(self, rows: DataFrame, is_deleted: Column) -> DataFrame:
        return rows.withColumns(
            {"_version": F.lit(self._log.version() + 1), "_deleted": is_deleted}
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_df = top_per_group(
            changes_df, self.keys, [F.desc("_version")], 1, rank="_rank"
        )
        return latest_df.filter(~F.col("_deleted")).select(*self.columns)
