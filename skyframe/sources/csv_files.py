"""Reading headed CSV files with column types inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_inferred(spark: SparkSession, paths: str | list[str], sampling_ratio: float = 1.0) -> DataFrame:
    """Read headed CSV files whose column types Spark infers in one extra pass over the data.

    All ``paths`` must share one header. The header is checked against every file
    (``enforceSchema=false``), so a file whose columns come in another order fails instead of being read
    by position. Blank lines and repeats of the header line are skipped.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )


SCHEMA_REPORT = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("column", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: 1-based position, column name, Spark type and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)
