"""Relational jobs against SQL that states their results, on the regular and the odd tables."""

import pytest

from notecast.models.gap_models import forecast_sql
from notecast.plans import  notes_jobs


def test_gap_laws(spark, odd):
    from pyspark.sql import functions as F
    gaps = notes_jobs.release_gaps(spark, odd)
    notes = spark.read.parquet(f"{odd}/release_notes.parquet")
    assert gaps.agg(F.sum("releases")).first()[0] == notes.count()
    per = gaps.groupBy("product").agg(
        F.sum(F.col("days_until_next_release").isNull().cast("int")).alias("nulls"),
        F.sum("days_until_next_release").alias("total"),
        F.datediff(F.max("date"), F.min("date")).alias("span"),
        F.min("days_until_next_release").alias("smallest"))
    bad = per.where((F.col("nulls") != 1) | (F.coalesce(F.col("total"), F.lit(0)) != F.col("span"))
                    | (F.col("smallest") < 1))
    assert bad.count() == 0


def test_newest_first_rank_ignores_partitioning(spark, sf001):
    a = notes_jobs.newest_first_notes(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = notes_jobs.newest_first_notes(spark, sf001)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
