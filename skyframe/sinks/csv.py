"""Writing tables as CSV text with a header and reading them back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Values are written as given: no whitespace trimming, quotes only where needed, empty text quoted so it
# stays distinct from null on the way back.
_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {**_OPTIONS, "emptyValue": '""'}
# On reading, an unquoted empty field is null and a quoted empty field is empty text. The parser reports
# the first as the null marker and the second as empty text, so the marker must be a value text never
# holds.
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV dataset at ``path``: part files written in parallel, each with a header."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv` back with its known schema."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
