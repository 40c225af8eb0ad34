"""Taking rows out of a table of documents by decisions that name them by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def only_kept(documents: DataFrame, decisions: DataFrame, mark: Column, path: str) -> DataFrame:
    """Those of ``documents`` that ``decisions`` (doc_id, mark, kept; one for each row) keep; of rows that repeat both id and mark, any one.

    The id alone doesn't name a row: ids may be missing, or repeated with another text. ``mark`` is the digest of the documents' text that the decisions hold.
    The rows to drop and the repeated ones are kept at ``path``, so that their size decides how they are joined; where none repeat, nothing is read for them.
    """
    counts = decisions.groupBy(F.col("doc_id").alias("decided_id"), F.col("mark").alias("decided_mark")).agg(F.first("kept").alias("stays"), F.count("*").alias("n"))
    counts.where("NOT stays OR n > 1").write.partitionBy("stays").parquet(path)
    schema = counts.drop("n").schema
    decided = documents.sparkSession.read.schema(schema).parquet(path)

    def joined(keys: DataFrame, how: str) -> DataFrame:
        return documents.join(keys, documents["doc_id"].eqNullSafe(keys["decided_id"]) & (mark == keys["decided_mark"]), how)

    repeated = joined(decided.where("stays"), "left_semi").select(F.struct(documents["doc_id"], mark).alias("key"), F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    return joined(decided, "left_anti").union(repeated.dropDuplicates(["key"]).select("row.*"))
