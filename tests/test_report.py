"""The report over all store analyses."""

from __future__ import annotations

import inspect
import threading

from cadenza.plans import ( report,
                           )


def test_report_runs_analyses_at_once(spark, hand, scratch, monkeypatch):
    met = threading.Barrier(2, timeout=60)

    def waiting(spark, store):
        met.wait()  # fails unless another analysis runs meanwhile
        return store.stored("shared_genres", store.genres)

    monkeypatch.setattr(report, "ANALYSES", {"first": waiting, "second": waiting})
    assert [row["analysis"] for row in report.store_analysis_report(spark, hand, f"{scratch}/report").collect()] == [
        "first", "second"]
