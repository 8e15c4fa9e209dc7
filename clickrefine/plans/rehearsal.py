"""End-to-end smoke test for a new installation."""

from collections.abc import Sequence

from clickrefine.plans.ingest import CheckedFiles
from clickrefine.plans.loads import load_silver
from clickrefine.plans.maintenance import ReconciliationCounts, reconcile, reset
from clickrefine.scratch import temporary_stages
from clickrefine.sources.csv import EventFiles
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import Table


@temporary_stages()
def rehearse(
    files: str | Sequence[str], raw: Table, silver: Table, marks: WatermarkStore
) -> ReconciliationCounts:
    """Truncate the tables, then load `files` into silver: half with a full load, half with an incremental load.

    The returned row counts differ by the number of rejected and late-arriving rows.
    """
    reset(raw, silver, marks)
    checked_files = CheckedFiles(EventFiles.read(marks.spark, files))
    midpoint = checked_files.record_count // 2
    raw.replace(checked_files.records(limit=midpoint, per_file=False))
    load_silver(raw, silver, marks, full=True)
    raw.append(checked_files.records(offset=midpoint, per_file=False))
    load_silver(raw, silver, marks)
    return reconcile(raw, silver)
