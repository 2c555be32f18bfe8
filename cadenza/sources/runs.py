"""Tables that a repeated job updates together.

Each run writes to a new folder of its own. One row in a log publishes the folder
once all of its tables are complete, so readers see whole runs only. What a stopped
run has left is never read, and the next run starts from the last published one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class RunTables:
    """Tables with the given ``schemas`` under ``path``, and a new run that can write to them."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str | StructType]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas
        try:
            log = spark.read.schema("run int, folder string").parquet(f"{self.path}/_runs").collect()
        except AnalysisException:  # nothing was published yet
            log = []
        self.published = [row["folder"] for row in sorted(log)]
        self._new = f"run-{uuid.uuid4().hex}"

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{self.path}/{f}/{name}" for f in folders])

    def rows(self, name: str) -> DataFrame:
        """What all published runs have written to a table."""
        return self._read(name, self.published)

    def latest(self, name: str) -> DataFrame:
        """What the last published run has written to a table."""
        return self._read(name, self.published[-1:])

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the new run's rows of a table and return them as stored."""
        rows.select(*self.spark.createDataFrame([], self.schemas[name]).columns).write.parquet(
            f"{self.path}/{self._new}/{name}")
        return self._read(name, [self._new])

    def publish(self) -> None:
        """Let readers see the new run, which has written all of its tables."""
        row = self.spark.createDataFrame([(len(self.published), self._new)], "run int, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/_runs")
        self.published.append(self._new)
        self._new = f"run-{uuid.uuid4().hex}"
