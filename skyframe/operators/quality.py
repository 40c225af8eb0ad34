"""Counts, data-contract checks, previews and the deduplicated state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.schemas import STATE_COLUMNS, TABLE_COLUMNS


def count_rows(df: DataFrame) -> DataFrame:
    """Number of rows, duplicates and rows with nulls included (partial counts, then one final sum)."""
    return df.agg(F.count("*").alias("n"))


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Number of distinct rows over all columns; null equals null and NaN equals NaN.

    ``distinct`` groups by every column, which keeps rows holding nulls; ``count_distinct(*cols)`` would
    skip them.
    """
    return df.distinct().agg(F.count("*").alias("n"))


def _not_nan(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def contract_report(states: DataFrame) -> DataFrame:
    """Rows breaking each documented data-dictionary rule, one row per rule (zero allowed).

    NaN compares greater than every number in Spark, so the order rule guards each comparison with an
    explicit NaN test (a comparison with NaN counts as false).
    """
    icao_bad = F.col("icao24").isNull() | ~F.col("icao24").rlike(r"^[0-9a-f]{6}\z")
    squawk_bad = F.col("squawk").isNotNull() & ~F.col("squawk").rlike(r"^[0-7]{4}\z")
    t = F.col("time").cast("double")
    order_bad = (
        (_not_nan("lastcontact") & F.col("time").isNotNull() & (t <= F.col("lastcontact")))
        | (_not_nan("lastcontact") & _not_nan("lastposupdate") & (F.col("lastposupdate") > F.col("lastcontact")))
    )
    required_bad = (
        F.col("alert").isNull() | F.col("icao24").isNull() | F.col("onground").isNull()
        | F.col("spi").isNull() | F.col("time").isNull()
    )
    row_rules = states.agg(
        F.count_if(icao_bad).alias("icao24_format"),
        F.count_if(squawk_bad).alias("squawk_format"),
        F.count_if(F.coalesce(order_bad, F.lit(False))).alias("time_order"),
        F.count_if(required_bad).alias("required_present"),
    ).select(F.expr(
        "stack(4, 'icao24_format', icao24_format, 'squawk_format', squawk_format, "
        "'time_order', time_order, 'required_present', required_present) AS (rule, violations)"
    ))
    per_second = (
        states.select(*STATE_COLUMNS).distinct()
        .groupBy("icao24", "time").agg(F.count("*").alias("_variants"))
        .agg(F.count_if(F.col("_variants") >= 2).alias("violations"))
        .select(F.lit("one_per_aircraft_second").alias("rule"), "violations")
    )
    return row_rules.unionByName(per_second).select("rule", F.col("violations").cast("bigint").alias("violations"))


def preview_rows(states: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows in a fixed total order: hour, time, icao24, callsign, then the rest.

    Ascending with nulls first; Spark orders NaN after every number and false before true. ``limit``
    after ``orderBy`` plans as a distributed top-n, never a full sort on one task.
    """
    lead = ["hour", "time", "icao24", "callsign"]
    rest = [c for c in TABLE_COLUMNS if c not in lead]
    order = [F.col(c).asc_nulls_first() for c in lead + rest]
    return states.select(*TABLE_COLUMNS).orderBy(*order).limit(n)


def distinct_states(states: DataFrame) -> DataFrame:
    """Each distinct vector once, under the first hour it arrived in, with its number of copies."""
    return states.groupBy(*STATE_COLUMNS).agg(
        F.min("hour").alias("hour"), F.count("*").alias("copies")
    ).select(*STATE_COLUMNS, "hour", "copies")


def hourly_ingest_report(states: DataFrame) -> DataFrame:
    """Per arrival hour: rows read, distinct rows, rows rejected as missing or NaN, and rows kept.

    A row with both a missing field and a NaN counts once, as missing. The distinct count groups by all
    columns first (partial aggregation on every column) and is joined to the per-hour counts on the hour,
    one small row per hour on each side.
    """
    from skyframe.operators import cleaning

    missing = cleaning.missing_any()
    nan = ~missing & cleaning.nan_any()
    counts = states.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing, 1)).alias("rejected_missing"),
        F.count(F.when(nan, 1)).alias("rejected_nan"),
    )
    distinct = states.select(*TABLE_COLUMNS).distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return counts.join(distinct, "hour", "inner").select(
        F.col("hour").cast("bigint").alias("hour"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("rejected_missing").cast("bigint").alias("rejected_missing"),
        F.col("rejected_nan").cast("bigint").alias("rejected_nan"),
        (F.col("rows") - F.col("rejected_missing") - F.col("rejected_nan")).cast("bigint").alias("kept"),
    )


def reconciliation(lines: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per hour how many rows of both inputs (all state-vector columns and the hour) pair up, and how many of either are left over.

    Rows pair when all columns are equal; null equals null and NaN equals NaN. Repeated rows pair as often as both inputs have them.
    """
    sides = [df.select(*TABLE_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b")) for df, a, b in ((lines, 1, 0), (vectors, 0, 1))]
    rows = sides[0].union(sides[1]).groupBy(*TABLE_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    both = F.least("a", "b")
    return rows.groupBy("hour").agg(F.sum(both).alias("in_both"), F.sum(F.col("a") - both).alias("only_lines"), F.sum(F.col("b") - both).alias("only_vectors"))
