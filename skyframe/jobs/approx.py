"""Approximate traffic reports and model-based altitude filling over the state-vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import cleaning, imputation, sketches
from skyframe.sources import tables


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per event-time hour (relative standard error 1%)."""
    return sketches.distinct_aircraft_per_hour(tables.states(spark, data_dir).select("icao24", "time"))


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile GNSS altitude per hour of cleaned vectors (rank error 0.1%)."""
    kept = cleaning.kept_rows(tables.states(spark, data_dir))
    return sketches.altitude_quantiles_per_hour(kept)


def approx_top_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callsigns making up at least 1% of cleaned vectors, counts within 0.1% of all vectors."""
    kept = cleaning.kept_rows(tables.states(spark, data_dir))
    return sketches.heavy_callsigns(kept, phi=0.01, epsilon=0.001)


def geoaltitude_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All state vectors, with missing GNSS altitudes filled by a model fitted on vectors with both."""
    states = tables.states(spark, data_dir)
    model = imputation.fit_altitude_model(imputation.training_rows(states))
    return imputation.impute_geoaltitude(states, model)
