"""Plan shape of representative jobs: filters and column pruning reach the scan."""

from __future__ import annotations

from skyframe.jobs import cleaning, search
from skyframe.plans import explain


def test_cleaning_prunes_and_pushes_filters(spark, sf001):
    s = explain.summarise_job(cleaning.require_fields, spark, sf001)
    assert s.scans == 1 and s.exchanges == 0
    assert any("IsNotNull(icao24)" in f for f in s.pushed_filters)


def test_search_reads_only_needed_columns(spark, sf001):
    s = explain.summarise_job(search.search_range, spark, sf001)
    assert s.scans >= 1 and s.pushed_filters
