"""Parquet tables with atomic writes.

Spark's overwrite mode clears the target before writing, and its append mode duplicates a batch on
retry. To avoid both, each write goes to a new directory and is then committed with a marker file:

    silver/write=000001-3f9c1a2b/event_date=2024-03-01/part-....parquet
    silver/_published/0/000001-3f9c1a2b.replace.events_hwm-1

The latest marker holds a manifest of the table's directories, and each earlier batch label has its own file, so no
operation needs to scan the full history. Only one writer at a time is supported. Nothing is ever deleted:
`unused_folders` lists the directories that can be removed.
"""

import dataclasses
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrefine.folders import Folder
from clickrefine.operators.layout import (
    dated_layout,
    partition_local_layout,
    sorted_layout,
)
from clickrefine.schema import RAW_SCHEMA, SILVER_SCHEMA
from clickrefine.scratch import COMPRESSION, new_scratch_path, sortable_splits
from clickrefine.sources.cursor import Mark

Transform = Callable[[DataFrame], DataFrame]

MARKERS_PER_PAGE = 1000
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(Protocol):
    """Interface for the source or target of a load. Write methods return the number of rows written."""

    schema: StructType

    def check(self) -> None:
        """Raise `ConnectionError` if the underlying storage is unreachable."""

    def exists(self) -> bool: ...

    def count(self) -> int: ...

    def read(self) -> DataFrame: ...

    def read_above(self, mark: Mark) -> DataFrame:
        """Read the rows above the watermark. The result is stable across repeated evaluations."""

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Return `rows` as they would be read back after a write."""

    def ordered_by(self, layout: Transform) -> "Table":
        """Return this table, configured to use `layout` if it stores its rows sorted by time."""

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows`, creating it if needed."""

    def append(self, rows: DataFrame, batch: str = "") -> int:
        """Append `rows`, creating the table if needed. Idempotent for a given `batch` label."""

    def store_batch(self, rows: DataFrame, start: Mark, end: Mark, full: bool) -> int:
        """Idempotently write the batch between two watermarks, overwriting the table if `full`."""

    def resumed(self, mark: Mark) -> Mark:
        """Return the watermark to resume from: `mark`, unless the next batch is already written and cannot be rerun."""


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written differs from the expected count."""


class CommitMarker(NamedTuple):
    """A committed write's name, mode ('append', 'replace' or 'patch') and batch label."""

    name: str
    mode: str
    batch: str

    @property
    def file_name(self) -> str:
        return f"{self.name}.{self.mode}.{quote(self.batch, safe='')}"


_NO_COMMIT = CommitMarker("0", "", "")


class _ActiveWrite(NamedTuple):
    """A manifest entry listing a write's active `partitions`. `whole` is true if none has been overwritten."""

    name: str
    mode: str
    batch: str
    partitions: list[str]
    whole: bool = True


@dataclasses.dataclass(frozen=True)
class ParquetTable:
    """A Parquet `Table` at `path`. On write, `conversion` transforms values and `layout` sets the physical layout.

    Partition-level operations apply to the first column in `partition_by`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    layout: Transform | None = dataclasses.field(default=None, compare=False)
    conversion: Transform | None = None

    def check(self) -> None:
        self._latest()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits so far."""
        return _parse_version(self._latest().name)

    def history(self, since: int = 0) -> list[CommitMarker]:
        """Return the commits after version `since`, oldest first."""
        pages = range(
            max(since, 0) // MARKERS_PER_PAGE, self.version() // MARKERS_PER_PAGE + 1
        )
        return [
            marker
            for page in pages
            for marker in self._markers(page)
            if _parse_version(marker.name) > since
        ]

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch label has ever been committed."""
        return self._latest().batch == batch or self._labels().has(
            _batch_label_filename(batch)
        )

    def folders(self) -> list[str]:
        """List the table's active data directories."""
        return [
            folder
            for write in self._in_force(self._latest())
            for folder in self._folders_of(write)
        ]

    def unused_folders(self) -> list[str]:
        """List the directories of overwritten and uncommitted writes, for a retention job to delete."""
        active_writes = {write.name: write for write in self._in_force(self._latest())}
        unused = []
        for entry in self._root.names():
            folder, write = f"{self.path}/{entry}", active_writes.get(
                entry.removeprefix("write=")
            )
            if write and not write.whole:
                unused += [
                    f"{folder}/{name}"
                    for name in self._partitions_in(folder)
                    if name not in write.partitions
                ]
            elif not write and entry.startswith("write="):
                unused.append(folder)
        return unused

    def writes_by_partition(self) -> Counter[str]:
        """Count the active writes in each partition, keyed by the partition value as a string."""
        writes = self._in_force(self._latest())
        return Counter(
            name.partition("=")[2] for write in writes for name in write.partitions
        )

    def count(self) -> int:
        return self.read().count()

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table does not exist."""
        return self.scan().select(*self.schema.names)

    def scan(self) -> DataFrame:
        """Like `read`, but include the partition columns to allow partition pruning."""
        return self._scan(self.folders()).drop("write")

    def read_partitions(self, values: Collection[object]) -> DataFrame:
        """Read the given partitions without listing any other partition directory."""
        selected = self._partition_names(values)
        writes = self._in_force(self._latest())
        folders = [
            f"{self._folder(write.name)}/{name}"
            for write in writes
            for name in selected & set(write.partitions)
        ]
        return self._scan(sorted(folders)).select(*self.schema.names)

    def read_located(self) -> DataFrame:
        """Read the table with the `file_path` and `row_index` metadata columns. The table must exist."""
        return self._scan(self.folders()).select(
            *self.schema.names, "_metadata.file_path", "_metadata.row_index"
        )

    def read_above(self, mark: Mark) -> DataFrame:
        return mark.rows_above(self.scan()).select(*self.schema.names)

    def as_stored(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.schema.names).to(self.schema)
        return self.conversion(rows) if self.conversion else rows

    def ordered_by(self, layout: Transform) -> "ParquetTable":
        return (
            dataclasses.replace(self, layout=layout)
            if self.layout is sorted_layout
            else self
        )

    def replace(
        self, rows: DataFrame, batch: str = "", expected_rows: int | None = None
    ) -> int:
        """Overwrite the table. If `expected_rows` is set, validate the new files' row count before committing."""
        return self._write(rows, self._latest(), "replace", batch, [], expected_rows)

    def append(self, rows: DataFrame, batch: str = "") -> int:
        """Append `rows`, replacing any earlier append with the same `batch` label."""
        latest = self._latest()
        writes = self._in_force(latest)
        retained = [
            w
            for w in writes
            if not (batch and (w.batch, w.mode, w.whole) == (batch, "append", True))
        ]
        if batch and retained == writes and self.has_batch(batch):
            raise RuntimeError(
                f"Batch {batch} is part of a rewrite of {self.path}; only a full load can repeat it."
            )
        return self._write(rows, latest, "append", batch, retained)

    def replace_partitions(
        self,
        values: Collection[object],
        rows: DataFrame,
        batch: str = "",
        as_of: int | None = None,
    ) -> int:
        """Overwrite only the given partitions with `rows`. If `as_of` is set, keep writes made after that version."""
        latest = self._latest()
        replaced = self._partition_names(values)
        retained = []
        for write in self._in_force(latest):
            remaining = [name for name in write.partitions if name not in replaced]
            if remaining == write.partitions or (
                as_of is not None and _parse_version(write.name) > as_of
            ):
                retained.append(write)
            elif remaining:
                retained.append(write._replace(partitions=remaining, whole=False))
        return self._write(rows, latest, "patch", batch, retained)

    def filter_partitions(self, values: Collection[object], keep: Transform) -> int:
        """Rewrite the given partitions with only the rows that pass `keep`, a filter that must not shuffle them.

        Each file is rewritten independently, which preserves the layout without redistributing the rows.
        """
        table = dataclasses.replace(self, layout=partition_local_layout(self.layout))
        with sortable_splits(self.spark, file_by_file=True):
            return table.replace_partitions(values, keep(self.read_partitions(values)))

    def store_batch(self, rows: DataFrame, start: Mark, end: Mark, full: bool) -> int:
        if not full and self.has_batch(end.next_batch):
            raise RuntimeError(
                f"Mark {start.name} is several batches behind {self.path}; restore its store."
            )
        return (self.replace if full else self.append)(rows, start.next_batch)

    def resumed(self, mark: Mark) -> Mark:
        return mark

    def _write(
        self,
        rows: DataFrame,
        latest: CommitMarker,
        mode: str,
        batch: str,
        retained: list[_ActiveWrite],
        expected: int | None = None,
    ) -> int:
        marker = CommitMarker(
            f"{_parse_version(latest.name) + 1:06d}-{uuid.uuid4().hex[:8]}", mode, batch
        )
        folder = self._folder(marker.name)
        rows = self.as_stored(rows)
        if self.layout:
            rows = self.layout(rows)
        # Observe after applying the layout, or the sampling pass of range partitioning would be counted too.
        observation = Observation()
        writer = rows.observe(
            observation, F.count("*").alias("rows")
        ).write.partitionBy(*self.partition_by)
        writer.parquet(folder, compression=COMPRESSION)
        if (
            expected is not None
            and (actual := self._scan([folder]).count()) != expected
        ):
            raise RowCountMismatch(
                f"{self.path} is unchanged: wrote {actual} rows, not {expected}."
            )
        if latest.batch and not self._labels().has(_batch_label_filename(latest.batch)):
            self._labels().create(_batch_label_filename(latest.batch))
        manifest = json.dumps(
            [*retained, _ActiveWrite(*marker, self._partitions_in(folder))]
        )
        self._page(_parse_version(marker.name) // MARKERS_PER_PAGE).create(
            marker.file_name, manifest
        )
        return observation.get["rows"]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _in_force(self, latest: CommitMarker) -> list[_ActiveWrite]:
        if latest == _NO_COMMIT:
            return []
        manifest = self._page(_parse_version(latest.name) // MARKERS_PER_PAGE).read(
            latest.file_name
        )
        return [_ActiveWrite(*write) for write in json.loads(manifest)]

    def _folders_of(self, write: _ActiveWrite) -> list[str]:
        folder = self._folder(write.name)
        return (
            [folder]
            if write.whole
            else [f"{folder}/{name}" for name in write.partitions]
        )

    def _partitions_in(self, folder: str) -> list[str]:
        return Folder(self.spark, folder).names() if self.partition_by else []

    def _partition_names(self, values: Collection[object]) -> set[str]:
        return {
            f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _latest(self) -> CommitMarker:
        pages = sorted(map(int, (self._root / "_published").names()), reverse=True)
        return next(
            (marker for page in pages for marker in reversed(self._markers(page))),
            _NO_COMMIT,
        )

    def _markers(self, page: int) -> list[CommitMarker]:
        markers = (
            CommitMarker(*unquote(name).split(".", 2))
            for name in self._page(page).names()
        )
        return sorted(markers, key=lambda marker: _parse_version(marker.name))

    def _page(self, number: int) -> Folder:
        return self._root / f"_published/{number}"

    def _labels(self) -> Folder:
        return self._root / "_earlier_batches"

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _folder(self, name: str) -> str:
        return f"{self.path}/write={name}"


def _batch_label_filename(batch: str) -> str:
    return f"batch-{quote(batch, safe='')}"


def _parse_version(write_name: str) -> int:
    return int(write_name.partition("-")[0])


def read_above(source: Table | DataFrame, mark: Mark) -> DataFrame:
    """Return the rows above the watermark from either a table or a DataFrame."""
    return (
        mark.rows_above(source)
        if isinstance(source, DataFrame)
        else source.read_above(mark)
    )


def raw_table(
    spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA
) -> ParquetTable:
    """Return a raw events table partitioned by date and load number (if present), so incremental reads can prune."""
    partition_cols = (
        ("event_date", "load_no") if "load_no" in schema.names else ("event_date",)
    )
    return ParquetTable(spark, path, schema, partition_cols, dated_layout)


def silver_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a silver events table partitioned by date and sorted by time, then product."""
    return ParquetTable(spark, path, SILVER_SCHEMA, ("event_date",), sorted_layout)


def publish(rows: DataFrame, name: str, tables_dir: str | None = None) -> DataFrame:
    """Write `rows` to the table `name`, overwriting any earlier version, and read them back.

    The table is stored in `tables_dir`, which defaults to a new directory under the shared checkpoint directory.
    """
    spark = rows.sparkSession
    table = ParquetTable(
        spark,
        f"{tables_dir or new_scratch_path(spark, 'output')}/{name}",
        rows.schema.toNullable(),
    )
    table.replace(rows)
    return table.read()


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literal rows, such as run metrics, casting the values to `schema`."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows or [[None] * len(fields)]
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.array(*structs)))
        .filter(F.lit(bool(rows)))
    )
