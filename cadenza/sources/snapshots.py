"""Tables maintained by batch merges, with a log of committed batches.

Plain Parquet has no MERGE, so a merged table is kept as numbered snapshot
folders: a merge writes the whole new state into the next snapshot folder,
then appends one log row per batch it applied. Readers take the newest
snapshot named in the log, so a job stopped half-way leaves the last
committed state readable; on restart, batches already in the log are
skipped, and merging a batch twice changes nothing anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class SnapshotTable:
    """A folder holding ``snapshot=<n>/`` data and a ``_commits/`` log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log: list[tuple[str, int]] | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    def log(self) -> list[tuple[str, int]]:
        """Committed (batch, snapshot) pairs; the log is one row per batch.
        It is read once per object and kept up to date by ``commit``."""
        if self._log is None:
            try:
                rows = self.spark.read.parquet(self._log_path).collect()
            except AnalysisException:
                rows = []
            self._log = sorted((r["batch"], r["snapshot"]) for r in rows)
        return self._log

    def committed(self) -> set[str]:
        return {batch for batch, _ in self.log()}

    def version(self) -> int | None:
        log = self.log()
        return max(s for _, s in log) if log else None

    def current(self) -> DataFrame | None:
        """The newest committed state, or None before the first commit."""
        v = self.version()
        return None if v is None else self.spark.read.parquet(f"{self.path}/snapshot={v}")

    def commit(self, state: DataFrame, batches: Sequence[str]) -> DataFrame:
        """Write ``state`` as the next snapshot, then log ``batches`` as applied."""
        v = (self.version() or 0) + 1
        target = f"{self.path}/snapshot={v}"
        state.write.mode("overwrite").parquet(target)
        entries = self.spark.createDataFrame([(b, v) for b in batches], "batch string, snapshot int")
        entries.coalesce(1).write.mode("append").parquet(self._log_path)
        self._log = sorted(self.log() + [(b, v) for b in batches])
        return self.spark.read.parquet(target)
