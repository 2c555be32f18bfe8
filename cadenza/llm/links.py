"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root


def linked_groups(links: DataFrame, most_rounds: int = 200) -> DataFrame:
    """Smallest value reachable from each value, as (id, root), from links (a, b) in either direction.

    In each round every value takes the smallest root among its neighbours and
    then the root of its root, so that the way to the smallest value halves.
    Rounds end when nothing changes. Each is written to the session's checkpoint
    folder. If ``most_rounds`` were not enough, an error is raised.
    """
    checkpoint_root(links.sparkSession)
    both = (links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()).checkpoint()
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select(
        "id", F.least("id", "b").alias("root")).checkpoint()
    for _ in range(most_rounds):
        offers = (both.join(roots.select(F.col("id").alias("b"), "root"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("root").alias("offer")))
        lower = roots.join(offers, "id").select("id", F.col("root").alias("before"), F.least("root", "offer").alias("root"))
        jumped = lower.join(roots.select(F.col("id").alias("root"), F.col("root").alias("next")), "root")
        after = jumped.select("id", F.least("root", "next").alias("root"), "before").checkpoint()
        if after.filter("root <> before").isEmpty():
            return after.select("id", "root")
        roots = after.select("id", "root")
    raise RuntimeError(f"groups still change after {most_rounds} rounds")
