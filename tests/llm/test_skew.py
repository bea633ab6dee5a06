"""Joins for heavy keys and for selecting few rows equal plain joins."""

from pyspark.sql import functions as F

from ledgerspark.llm import skew


def test_selected_rows_are_those_of_a_plain_join(spark):
    rows = spark.range(5000).selectExpr("IF(id % 50 = 0, NULL, id - 300) AS doc_id", "id AS text", "'x' AS place")
    keys = spark.range(0, 6000, 7).selectExpr("id AS doc_id").union(spark.range(0, 60, 7).toDF("doc_id"))
    found = skew.select_rows(rows, keys, "doc_id")
    plain = rows.join(keys, "doc_id", "left_semi")
    assert found.columns == plain.columns
    assert found.count() == plain.count() > 600 and found.exceptAll(plain).isEmpty()
    assert skew.select_rows(rows, keys.limit(0), "doc_id").isEmpty()


def test_rows_of_a_heavy_key_meet_their_group_in_many_tasks(spark):
    rows = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id % 2000) AS key")
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).cache()
    found = skew.join_groups(rows, groups, "key", F.col("id"))
    assert found.exceptAll(rows.join(groups, "key").select(*found.columns)).isEmpty() and found.count() == 9000
    heavy = found.filter("key = -1").groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert heavy.count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
