"""Inspecting the physical plans of jobs: scans, pushed filters, shuffles and broadcasts.

Used while tuning a job: the formatted plan shows whether filters reach the Parquet scan
(``PushedFilters``), whether the scan reads only the needed columns (``ReadSchema``), and how many
exchanges (shuffles) and broadcasts the plan holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def formatted_plan(df: DataFrame) -> str:
    """The ``explain("formatted")`` text of ``df``'s physical plan."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@dataclass(frozen=True)
class PlanSummary:
    scans: int
    exchanges: int
    broadcasts: int
    pushed_filters: list[str]
    read_schemas: list[str]


def summarise(df: DataFrame) -> PlanSummary:
    """Counts of scans, shuffle exchanges and broadcasts, with each scan's pushed filters and read schema."""
    text = formatted_plan(df)
    return PlanSummary(
        scans=len(re.findall(r"^\(\d+\) Scan ", text, flags=re.M)),
        exchanges=len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)),
        broadcasts=len(re.findall(r"^\(\d+\) BroadcastExchange", text, flags=re.M)),
        pushed_filters=re.findall(r"PushedFilters: (\[.*\])", text),
        read_schemas=re.findall(r"ReadSchema: (.*)", text),
    )


def summarise_job(job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str) -> PlanSummary:
    """Build ``job`` over ``data_dir`` and summarise its plan without running the final query."""
    return summarise(job(spark, data_dir))
