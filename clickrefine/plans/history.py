"""Persistent history of load runs, including failures."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.plans.loads import RunMetrics
from clickrefine.sources.keyed import KeyedTable
from clickrefine.sources.tables import literal_rows

_COLUMNS = (
    "run_no int, started_at timestamp_ntz, status string, error string, write_mode string, "
    "rows_read bigint, rows_written bigint, rows_untimed bigint, seconds double"
)


class RunLog:
    """Audit table with one row per run. The status starts as 'running' and ends as 'success' or 'failed'."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._runs = KeyedTable(
            spark, path, _COLUMNS, ["run_no"], shard=F.expr("run_no div 1000")
        )

    def record(self, load_fn: Callable[[], RunMetrics]) -> RunMetrics:
        """Run `load_fn` and record its metrics. On failure, record the error and re-raise it."""
        now = datetime.now(UTC).replace(tzinfo=None)
        run = {"run_no": self._runs.read().count() + 1, "started_at": now.isoformat()}
        self._save(**run, status="running")
        try:
            metrics = load_fn()
        except Exception as error:
            self._save(**run, status="failed", error=f"{type(error).__name__}: {error}")
            raise
        self._save(**run, status="success", **asdict(metrics))
        return metrics

    def read(self) -> DataFrame:
        """Return all runs, most recent first."""
        return self._runs.read().orderBy(F.desc("run_no"))

    def _save(self, **values: object) -> None:
        row = [values.get(name) for name in self._runs.columns]
        self._runs.upsert(literal_rows(self._spark, [row], _COLUMNS))
