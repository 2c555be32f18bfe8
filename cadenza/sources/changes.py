"""Tables that streams maintain as a log of changes.

Each micro-batch writes its rows to a folder of its own. What it writes depends
on the batch, not on the history, and a replayed batch overwrites its folder,
so nothing is lost or counted twice after a failure. The state of a key is what
the newest batch with that key says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class ChangeTable:
    """Rows with the columns of ``schema`` under ``path``, in a folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changes of one micro-batch."""
        names = self.spark.createDataFrame([], self.schema).columns
        rows.select(*names).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def rows(self) -> DataFrame:
        """All rows written so far, with the number of their ``batch``."""
        schema = f"{self.schema}, batch bigint"
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:  # nothing was written yet
            return self.spark.createDataFrame([], schema)

    def current(self, key: str, before: int | None = None) -> DataFrame:
        """The rows of each ``key`` from the newest batch that has it, or from those ``before`` a batch."""
        rows = self.rows() if before is None else self.rows().filter(F.col("batch") < before)
        newest = rows.groupBy(key).agg(F.max("batch").alias("batch"))
        return rows.join(newest, [key, "batch"]).drop("batch")
