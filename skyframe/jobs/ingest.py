"""Loading hourly state-vector files into the cleaned, hour-partitioned table, with a per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe import storage
from skyframe.jobs.fragments import TABLE_COLUMNS_SQL
from skyframe.operators import quality
from skyframe.sinks import hourly_table
from skyframe.sources import tables


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every arrival hour into the cleaned table and report per hour what was read and kept."""
    states = tables.states(spark, data_dir)
    hourly_table.load_hours(states, f"{storage.run_folder(spark, 'hourly_ingest')}/cleaned")
    return quality.hourly_ingest_report(states)


HOURLY_INGEST_SQL = f"""
WITH c AS (
  SELECT hour, count(*) AS rows,
    count(*) FILTER (WHERE icao24 IS NULL OR lon IS NULL OR lat IS NULL OR time IS NULL OR geoaltitude IS NULL
                       OR velocity IS NULL OR callsign IS NULL) AS rejected_missing,
    count(*) FILTER (WHERE NOT (icao24 IS NULL OR lon IS NULL OR lat IS NULL OR time IS NULL OR geoaltitude IS NULL
                       OR velocity IS NULL OR callsign IS NULL)
                     AND (isnan(lon) OR isnan(lat) OR isnan(geoaltitude) OR isnan(velocity) OR callsign = 'NaN'))
      AS rejected_nan
  FROM state_vectors GROUP BY hour
), d AS (SELECT hour, count(*) AS distinct_rows FROM (SELECT DISTINCT {TABLE_COLUMNS_SQL} FROM state_vectors) GROUP BY hour)
SELECT CAST(c.hour AS BIGINT) AS hour, c.rows, d.distinct_rows, c.rejected_missing, c.rejected_nan,
       c.rows - c.rejected_missing - c.rejected_nan AS kept
FROM c JOIN d USING (hour)
"""
