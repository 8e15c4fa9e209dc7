"""Table maintenance: row count reconciliation, backfill, compaction and reset."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickrefine.operators.clean import heavy_sessions, exclude_sessions
from clickrefine.operators.multiset import few_missing_rows
from clickrefine.operators.refine import refine, filter_valid_events
from clickrefine.schema import RAW_COLUMNS, SESSION_CAP, extend_schema
from clickrefine.scratch import Staged, stage
from clickrefine.sources.cursor import WATERMARK_NAME, Mark
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import ParquetTable, Table, literal_rows, read_above

log = logging.getLogger(__name__)


class ReconciliationCounts(NamedTuple):
    """Source and target row counts. `target_rows` and `difference` are None if the target does not exist."""

    source_rows: int
    target_rows: int | None
    difference: int | None


def reconcile(source: Table | DataFrame, target: Table) -> ReconciliationCounts:
    """Compare the stored row counts of `source` and `target`."""
    source_rows = source.count()
    target_rows = target.count() if target.exists() else None
    counts = ReconciliationCounts(
        source_rows,
        target_rows,
        None if target_rows is None else source_rows - target_rows,
    )
    log.info("Tables counted: %s", counts)
    return counts


def reset(
    raw: Table,
    silver: Table,
    watermark_store: WatermarkStore,
    mark_name: str = WATERMARK_NAME,
) -> None:
    """Truncate the raw and silver tables if they exist, and clear the watermark."""
    for table in (raw, silver):
        if table.exists():
            table.replace(literal_rows(watermark_store.spark, [], table.schema))
    mark = watermark_store.get(mark_name) or Mark(mark_name)
    watermark_store.save(mark.moved_to(None))


@dataclass(frozen=True)
class ExpectedSilver:
    """Expected full-load `rows` between two watermarks, with daily `checksums` and oversized sessions (`heavy`)."""

    start: Mark
    end: Mark
    session_cap: int
    heavy: Staged
    rows: DataFrame
    checksums: frozenset[Row]


def expected_silver(
    raw: Table | DataFrame,
    silver: Table,
    mark: Mark,
    session_cap: int = SESSION_CAP,
    lookback: timedelta | None = None,
) -> ExpectedSilver:
    """Compute the baseline that `backfill` compares `silver` against. Scans `raw` twice and reads no silver rows."""
    start = _backfill_start(mark, lookback)
    refined = silver.as_stored(
        refine(mark.rows_not_above(read_above(raw, start)), session_cap=None)
    )
    oversized_sessions = heavy_sessions(
        filter_valid_events(read_above(raw, Mark())), session_cap
    )
    expected_df = exclude_sessions(start.rows_above(refined), oversized_sessions)
    return ExpectedSilver(
        start,
        mark,
        session_cap,
        oversized_sessions,
        expected_df,
        _daily_checksums(expected_df),
    )


def backfill(
    raw: Table | DataFrame,
    silver: Table,
    mark: Mark,
    session_cap: int = SESSION_CAP,
    lookback: timedelta | None = None,
    *,
    expected: ExpectedSilver | None = None,
) -> Staged:
    """Append and return the rows that a full load would write but that are missing from `silver`.

    Rows above the watermark are left to the next incremental load, which would otherwise duplicate them.
    No rows are deleted. Only dates with mismatched checksums are compared row by row. `lookback` limits
    the comparison to that interval before the watermark. Session sizes are always computed over all raw rows.

    Backfills from the same raw rows can reuse an `expected_silver` result via `expected`. Silver is always re-read.
    """
    start = _backfill_start(mark, lookback)
    expected = expected or expected_silver(raw, silver, mark, session_cap, lookback)
    if (expected.start, expected.end, expected.session_cap) != (
        start,
        mark,
        session_cap,
    ):
        raise ValueError(
            "The expected rows are those of another mark, lookback or session cap."
        )

    # Also exclude oversized sessions written by earlier batches, or their dates' checksums would never match.
    actual = exclude_sessions(
        mark.rows_not_above(silver.read_above(start)), expected.heavy
    )
    mismatches = expected.checksums - _daily_checksums(actual)
    date_filter = F.col("event_date").isin(
        [F.lit(row["event_date"]).cast("date") for row in sorted(mismatches)]
    )
    missing = few_missing_rows(
        *(df.filter(date_filter).select(*RAW_COLUMNS) for df in (expected.rows, actual))
    )
    backfilled = stage(refine(missing, session_cap=None))
    if backfilled.row_count:
        silver.append(backfilled.rows)
    log.info("Backfill added %d rows", backfilled.row_count)
    return backfilled


def _backfill_start(mark: Mark, lookback: timedelta | None) -> Mark:
    if mark.expression != "event_time":
        raise ValueError(
            f"A backfill needs a mark on event_time, not on {mark.expression}."
        )
    return Mark() if lookback is None else mark.moved_back(lookback)


def _daily_checksums(silver: DataFrame) -> frozenset[Row]:
    """Collect a row count and checksum per date. Dates are strings because Python dates stop at year 9999."""
    checksum = F.sum(F.xxhash64(*RAW_COLUMNS).cast("decimal(38,0)"))
    daily_stats = silver.groupBy("event_date").agg(
        F.count("*").alias("rows"), checksum.alias("checksum")
    )
    return frozenset(
        daily_stats.withColumn(
            "event_date", F.col("event_date").cast("string")
        ).collect()
    )


def compact(silver: ParquetTable, mark: Mark | None = None) -> None:
    """Compact appended files into a sorted layout. The rewrite is committed only if the row count matches.

    Pass the watermark of the load that writes the table as `mark` to detect an unfinished batch awaiting retry.
    """
    if mark and silver.has_batch(mark.next_batch):
        raise RuntimeError(
            f"Batch {mark.next_batch} is unfinished; repeat that load before compacting."
        )
    df = silver.read()
    silver.replace(df, expected_rows=df.count())


def layout_report(silver: ParquetTable) -> DataFrame:
    """Report the file layout per date: row count, time range, file count and rows out of order within a file."""
    sort_key = F.struct("event_time", "product_id")
    file_window = Window.partitionBy("file_path").orderBy("row_index")
    return (
        _sorted_run_boundaries(silver.read_located())
        .withColumn("misplaced", sort_key < F.lag(sort_key).over(file_window))
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count_if("misplaced").alias("out_of_order"),
            F.count_distinct("file_path").alias("file_count"),
        )
    )


def _sorted_run_boundaries(df: DataFrame) -> DataFrame:
    """Return the first and last row of each sorted run, with `rows` counting from each boundary up to the next.

    Interior rows are checked by the task that reads them, so a sorted file adds almost nothing to the shuffle.
    """

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            current, previous = batch.slice(1), batch.slice(0, len(batch) - 1)

            def compare(
                op: Callable[[pa.Array, pa.Array], pa.Array], name: str
            ) -> np.ndarray:
                return (
                    op(current[name], previous[name])
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )

            adjacent = compare(pc.equal, "file_path") & (
                np.diff(batch["row_index"].to_numpy()) == 1
            )
            ties_in_order = compare(pc.equal, "event_time") & compare(
                pc.greater_equal, "product_id"
            )
            same_run = (
                adjacent
                & compare(pc.equal, "event_date")
                & (compare(pc.greater, "event_time") | ties_in_order)
            )
            boundaries = np.flatnonzero(
                ~(np.append(False, same_run) & np.append(same_run, False))
            )
            yield batch.take(boundaries).append_column(
                "rows", pa.array(np.diff(boundaries, append=len(batch)))
            )

    keys_df = df.select(
        "file_path", "row_index", "event_date", "event_time", "product_id"
    )
    return keys_df.mapInArrow(
        find_boundaries, extend_schema(keys_df.schema.toNullable(), rows=LongType())
    )
