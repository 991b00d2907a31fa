"""When to fetch each page next, if only so many fetches a day are allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.functions.columns import add_fractional_days, as_date

RATE_DAYS = 365


def fetch_schedule(manifest: DataFrame, pages: DataFrame, notes: DataFrame, as_of=None,
                   budget: float | None = None) -> DataFrame:
    """Share ``budget`` fetches a day (by default one for every two pages) among all listed pages.

    A page's rate is its number of release days in the last year, plus a half
    so that quiet pages are visited too. A release waits half the time between
    two fetches on average, so the waits of all releases are shortest when
    pages are fetched in proportion to the root of their rate. No page is
    fetched more than once a day; what such pages leave goes to the others.

    The factor that spends the budget is found among the distinct rates, of
    which there are no more than days in a year.
    """
    if budget is not None and budget <= 0:
        raise ValueError("budget must be above 0")
    day = as_date(as_of)
    released = (notes.where(F.col("page_id").isNotNull() & F.col("date").between(F.date_sub(day, RATE_DAYS - 1), day))
                .select("page_id", "date").distinct().groupBy("page_id").agg(F.count(F.lit(1)).alias("release_days")))
    fetched = pages.where(F.to_date("fetched_at") <= day).groupBy("page_id").agg(F.max("fetched_at").alias("last_fetch"))
    listed = (manifest.select("page_id", "product").join(released, "page_id", "left")
              .withColumn("release_days", F.coalesce("release_days", F.lit(0))))

    rate = (F.col("release_days") + 0.5) / RATE_DAYS
    everything = Window.partitionBy()
    busier = Window.orderBy(F.desc("release_days")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.orderBy(F.desc("release_days")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("n").over(everything)
    allowed = total / 2 if budget is None else F.lit(float(budget))
    # If all busier pages are fetched daily, this factor spends the rest on the others. It is
    # too small for any wrong number of daily pages, so the greatest is the one sought.
    factor = (allowed - F.coalesce(F.sum("n").over(busier), F.lit(0))) / F.sum(F.col("n") * F.sqrt(rate)).over(others)
    shares = (listed.groupBy("release_days").agg(F.count(F.lit(1)).alias("n"))
              .select("release_days", factor.alias("factor"), (allowed >= total).alias("enough"))
              .select("release_days", F.when(F.col("enough"), 1.0).otherwise(
                  F.greatest(F.lit(1.0), 1 / (F.max("factor").over(everything) * F.sqrt(rate)))).alias("every_days")))
    due = F.to_date(add_fractional_days(F.col("last_fetch"), F.col("every_days")))
    return (listed.join(shares, "release_days").join(fetched, "page_id", "left")
            .select("page_id", "product", rate.alias("rate"), "every_days", "last_fetch",
                    F.greatest(due, day).alias("next_fetch")))


FETCH_SCHEDULE_SQL = """
WITH RECURSIVE listed AS (
    SELECT m.page_id, m.product, (0.5 + count(DISTINCT n.date)) / 365 AS rate
    FROM page_manifest m LEFT JOIN release_notes n
      ON n.page_id = m.page_id AND n.date <= DATE '2026-12-01' AND n.date > DATE '2026-12-01' - 365
    GROUP BY ALL),
-- Halve the range that holds the factor until it is spent.
search(step, low, high) AS (
    SELECT 0, 0::DOUBLE, 1e6::DOUBLE
    UNION ALL
    SELECT step + 1, CASE WHEN spent < wanted THEN middle ELSE low END, CASE WHEN spent < wanted THEN high ELSE middle END
    FROM (SELECT step, low, high, (low + high) / 2 AS middle,
                 (SELECT sum(least(1, (low + high) / 2 * sqrt(rate))) FROM listed) AS spent,
                 (SELECT count(*) / 2 FROM listed) AS wanted FROM search)
    WHERE step < 90),
paced AS (
    SELECT page_id, product, rate, greatest(1, 1 / (high * sqrt(rate))) AS every_days
    FROM listed, (SELECT high FROM search ORDER BY step DESC LIMIT 1)),
fetched AS (
    SELECT page_id, max(fetched_at) AS last_fetch FROM note_pages
    WHERE fetched_at < DATE '2026-12-02' GROUP BY page_id)
SELECT page_id, product, rate, every_days, last_fetch,
       greatest(DATE '2026-12-01', (last_fetch + to_microseconds(round(every_days * 86400000000)::BIGINT))::DATE) AS next_fetch
FROM paced LEFT JOIN fetched USING (page_id)
"""
