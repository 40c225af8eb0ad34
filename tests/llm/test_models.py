"""Held-out accuracy of the fitted models, and their results for odd rows."""

import os

from pyspark.sql import functions as F

from skyframe.llm import quality, toxicity
from skyframe.sources.tables import load
from tests.llm.rows import documents, odd_texts


def test_quality_of_held_out_documents(spark, sf001):
    labels = load(spark, sf001, "labels").select("doc_id", "quality")
    rows = quality.scored_documents(spark, sf001).join(labels, "doc_id").where("held_out AND quality IS NOT NULL")
    right, majority = rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality")).first()
    assert right > max(majority, 1 - majority) + 0.05


def test_severity_of_held_out_documents(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")  # some hundred toxic documents with labels; a tenth of them is too few to learn from
    table, labels = load(spark, folder, "documents"), load(spark, folder, "labels").where("toxic IS NOT NULL")
    other = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(spark, table, labels.where(~other))
    rows = table.where(other).select("doc_id", toxicity.severity(model, "text").alias("s")).join(labels, "doc_id")
    found = {r.toxic: r for r in rows.groupBy("toxic").agg(F.avg((F.col("s.toxic_chance") >= 0.5).cast("int")).alias("share"), F.avg("s.severity").alias("s")).collect()}
    assert found[1].share > 0.8 and found[0].share < 0.02 and found[1].s > found[0].s + 1


def test_odd_rows_and_missing_labels(spark, sf0001):
    table, labels = documents(spark, odd_texts()), load(spark, sf0001, "labels")
    none = labels.limit(0)
    assert toxicity.without_toxic(spark, table, none).count() == 7
    forest = quality.fit(table, none)
    assert {r[0] for r in table.select(quality.quality_score(forest, "text")).collect()} == {0.5}
    assert toxicity.without_toxic(spark, table.limit(0), labels).count() == 0
