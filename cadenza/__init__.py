"""cadenza: sales and customer analytics for a digital music store, on Spark.

Every analysis is a function returning a lazy DataFrame built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the Parquet scans and
picks join strategies, and adaptive execution re-plans at run time.

Packages:

- ``cadenza.sources``: declared table schemas, the store loader and the
  "current version" views of the raw feeds.
- ``cadenza.functions``: column expressions shared by the analyses (exact
  rounding, calendar arithmetic, names).
- ``cadenza.operators``: reusable DataFrame operators (latest row per key,
  top-k, basket pair counting, equal-size groups, graph iterations).
- ``cadenza.plans``: the store's analyses, one module per subject.
- ``cadenza.streaming``: Structured Streaming and incremental jobs.
"""

from cadenza.session import build_session, work_dir
from cadenza.sources.store import Store

__all__ = ["Store", "build_session", "work_dir"]
