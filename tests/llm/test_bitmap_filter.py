from pyspark.sql import functions as F

from skyframe.llm.bitmap_filter import may_be_in


def test_all_members_and_few_others_pass(spark):
    rows = spark.range(-50_000, 50_000).withColumn("label", F.lit("x"))
    members = rows.where("id % 7 = 0").select(F.col("id").alias("member"))
    passed = may_be_in(rows, "id", members)
    assert passed.columns == rows.columns
    assert passed.where("id % 7 = 0").count() == members.count()
    assert passed.where("id % 7 != 0").count() < 100
    assert may_be_in(rows, "id", members.limit(0)).count() == 0
