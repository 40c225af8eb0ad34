"""Small made-up documents for the tests of the corpus operators, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Extra columns bear names that the operators use for their own columns.
DOCUMENTS = "doc_id bigint, text string, node int, label string, n int, s string, dropped_id int, found_id int, cut_id int"


def sentence(start: int, n: int = 40) -> str:
    """``n`` words that no sentence with another, distant start shares."""
    return " ".join(f"word{start + k}" for k in range(n))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, text, 1, "x", None, None, 1, 2, 3) for i, text in rows], DOCUMENTS)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and blank texts, a null id, a repeated row, and a text of two million characters."""
    return [(1, None), (2, ""), (3, " \n\t "), (None, "no id"), (5, "twice"), (5, "twice"), (6, "long text " * 200_000)]
