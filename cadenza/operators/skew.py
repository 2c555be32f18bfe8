"""Joins in which frequent keys are spread over many tasks.

A join by key brings all rows of one key into one task. ``spread_join`` numbers
the rows of a frequent key by a hash of another column and repeats the key's
row of the joined table once per number, so that each number can be joined in a
task of its own. Nothing is dropped and the result is that of a plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_keys(rows: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys that hold more than ``share`` of all rows, as (key, parts).

    ``parts`` is the number of parts of at most ``share`` of all rows that the
    key needs. There are fewer than 1 / ``share`` such keys, whatever the data.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select(key, F.ceil(F.col("n") / (total * share)).cast("int").alias("parts")).filter("parts > 1")


def spread_join(rows: DataFrame, table: DataFrame, key: str, by: str, frequent: DataFrame,
                how: str = "inner", tasks: int | None = None) -> DataFrame:
    """Join ``rows`` with ``table`` on ``key`` ('inner' or 'left'), with the rows of ``frequent`` keys spread by ``by``.

    ``frequent`` comes from :func:`frequent_keys`; its bounded size makes it safe to broadcast.
    With ``tasks``, that many tasks join the rows; otherwise Spark sets their number.
    """
    small = F.broadcast(frequent.select(key, F.col("parts").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    # Rows without a key match nothing; in a left join they are spread as well.
    part = F.pmod(F.xxhash64(by), F.when(F.col(key).isNull(), 1000).otherwise(parts)).cast("int")
    spread = rows.join(small, key, "left").withColumn("_part", part).drop("_parts")
    if tasks is not None:
        spread = spread.repartition(tasks, key, "_part")
    repeated = (table.join(small, key, "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return spread.join(repeated, [key, "_part"], how).drop("_part")


def spread_join_by_slice(rows: DataFrame, table: DataFrame, key: str, by: str, frequent: DataFrame,
                         slice_of: Column, slices: int, tasks_per_slice: int) -> DataFrame:
    """The left :func:`spread_join`, where no task gets rows of more than one slice.

    ``slice_of`` numbers the slice of each row of ``rows``, from 0 to below
    ``slices``. The rows are left as a write in folders by slice needs them, so
    they need no other shuffle once they carry the columns of ``table``, whose
    rows are repeated for each slice.
    """
    small = F.broadcast(frequent.select(key, F.col("parts").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(by), F.when(F.col(key).isNull(), 1000).otherwise(parts)).cast("int")
    task = (F.col("_slice") * tasks_per_slice + F.pmod(F.xxhash64(key, "_part"), F.lit(tasks_per_slice))).cast("int")

    def dealt(side: DataFrame) -> DataFrame:
        return (side.withColumn("_task", task).drop("_parts", "_slice")
                .repartitionById(slices * tasks_per_slice, F.col("_task")))

    spread = rows.join(small, key, "left").withColumn("_part", part).withColumn("_slice", slice_of)
    repeated = (table.join(small, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
                .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    return dealt(spread).join(dealt(repeated), [key, "_part", "_task"], "left").drop("_part", "_task")
