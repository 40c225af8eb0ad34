"""Filling missing GNSS altitudes from barometric altitude and position with a fitted linear model.

Many vectors carry a barometric altitude but no GNSS altitude and are rejected by cleaning. The gap
between the two altitudes varies smoothly with pressure level and position, so a linear model of
GNSS altitude on barometric altitude, latitude and longitude is fitted on the vectors that report both
and used to fill the others. The fit is Spark ML's normal-equation solver: one distributed aggregation
of a few-by-few matrix, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["baroaltitude", "lat", "lon"]


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.abs(F.col(c)) < F.lit(float("inf")))


def _has_features() -> Column:
    cond = _finite(FEATURES[0])
    for c in FEATURES[1:]:
        cond = cond & _finite(c)
    return cond


def training_rows(df: DataFrame) -> DataFrame:
    """Vectors that report both altitudes and a position: the rows the model is fitted on."""
    return df.where(_has_features() & _finite("geoaltitude"))


def fit_altitude_model(train: DataFrame) -> LinearRegressionModel:
    """Fit GNSS altitude on barometric altitude and position (least squares, normal equations)."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(train)
    lr = LinearRegression(featuresCol="_features", labelCol="geoaltitude", solver="normal", regParam=0.0)
    return lr.fit(assembled.select("_features", "geoaltitude"))


def predict_altitude(model: LinearRegressionModel, df: DataFrame) -> Column:
    """The model's prediction as a column expression over ``df``'s feature columns."""
    coef = model.coefficients.toArray()
    pred = F.lit(float(model.intercept))
    for c, w in zip(FEATURES, coef):
        pred = pred + F.col(c) * F.lit(float(w))
    return pred


def impute_geoaltitude(df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """``df`` with a missing or NaN GNSS altitude filled where the features are present.

    ``geoaltitude_imputed`` marks the filled rows; the prediction is a plain column expression, so the
    fill runs inside whole-stage code generation with no model call per row.
    """
    missing = F.col("geoaltitude").isNull() | F.isnan(F.col("geoaltitude"))
    fill = missing & _has_features()
    return df.withColumn("geoaltitude_imputed", fill).withColumn(
        "geoaltitude", F.when(fill, predict_altitude(model, df)).otherwise(F.col("geoaltitude"))
    )
