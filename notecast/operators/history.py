"""What the collected history lacks, and what a refresh of the notes would change.

A changelog page shows only its newest entries. Fetches that lie too far apart
leave days that no copy of the page covers, and a table rebuilt from the newest
copies loses entries that older copies still showed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.functions.columns import days_between
from notecast.operators.snapshots import ENTRY_KEY


def covered_days(found: DataFrame) -> DataFrame:
    """The first and last day that each snapshot covers in full.

    ``found`` holds the extracted entries. The day of the oldest entry may have
    been cut off, and the day of the fetch was not over, so neither counts.
    Snapshots that cover no day are left out.
    """
    return (found.groupBy("snapshot_id", "page_id", "fetched_at").agg(F.min("date").alias("oldest"))
            .select("page_id", F.date_add("oldest", 1).alias("first_day"),
                    F.date_sub(F.to_date("fetched_at"), 1).alias("last_day"))
            .where("first_day <= last_day"))


def history_holes(found: DataFrame, manifest: DataFrame, notes: DataFrame) -> DataFrame:
    """Longest runs of days between two covered days of a page that no snapshot covers.

    ``stored_days`` counts the days of the hole on which the stored notes have
    an entry of the page all the same. The product is null for unlisted pages.
    """
    earlier = Window.partitionBy("page_id").orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, -1)
    holes = (covered_days(found).withColumn("covered_to", F.max("last_day").over(earlier))
             .select("page_id", F.date_add("covered_to", 1).alias("first_day"), F.date_sub("first_day", 1).alias("last_day"))
             .where("first_day <= last_day"))
    stored = notes.where("page_id IS NOT NULL").select("page_id", "date").distinct()
    inside = (holes.page_id == stored.page_id) & stored.date.between(holes.first_day, holes.last_day)
    return (holes.join(stored, inside, "left")
            .groupBy(holes.page_id, "first_day", "last_day").agg(F.count("date").alias("stored_days"))
            .join(manifest.select("page_id", "product"), "page_id", "left")
            .select("page_id", "product", "first_day", "last_day",
                    (days_between(F.col("last_day"), F.col("first_day")) + 1).alias("days"), "stored_days"))


def refresh_impact(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per product, the entries and release days that replacing ``stored`` by ``rebuilt`` loses or adds.

    Entries are equal if date, type, description and link are; nulls equal each
    other. Of an entry stored three times and rebuilt once, one copy is kept and
    two are lost. Counts go up in two steps, from entries to days to products, so
    a large product is never gathered in one task.
    """
    before = stored.select("product", *ENTRY_KEY, F.lit(1).alias("old"), F.lit(0).alias("new"))
    after = rebuilt.select("product", *ENTRY_KEY, F.lit(0).alias("old"), F.lit(1).alias("new"))
    entries = before.unionByName(after).groupBy("product", *ENTRY_KEY).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    days = entries.groupBy("product", "date").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(F.least("old", "new")).alias("kept"))
    had, has = F.col("old") > 0, F.col("new") > 0
    return days.groupBy("product").agg(
        F.sum("old").alias("stored"), F.sum("new").alias("rebuilt"), F.sum("kept").alias("kept"),
        F.sum(F.col("old") - F.col("kept")).alias("lost"), F.sum(F.col("new") - F.col("kept")).alias("added"),
        F.count_if(had & ~has).alias("lost_days"), F.count_if(has & ~had).alias("added_days"),
        F.max(F.when(had, F.col("date"))).alias("last_before"), F.max(F.when(has, F.col("date"))).alias("last_after"))
