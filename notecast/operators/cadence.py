"""Release cadence: per-product daily counts, gaps between release days, series.

Every operator here first collapses notes to one row per (product, day) with
a partial (map-side) aggregate. A product's series is therefore bounded by
the number of calendar days it spans, however many entries a hot product
stores, and the per-product window that follows never sees raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notecast.functions.columns import as_date, days_between


def daily_counts(notes: DataFrame) -> DataFrame:
    """Entries per (product, date), duplicates included."""
    return (notes.groupBy("product", "date")
            .agg(F.count(F.lit(1)).alias("releases")))


DAILY_RELEASE_COUNTS_SQL = """
SELECT product, date, count(*)::BIGINT AS releases
FROM release_notes GROUP BY product, date
"""


def release_gaps(notes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per product and release day: entry count and days to the next release day.

    The gap is null on a product's latest day. The window is partitioned by
    product over the already aggregated days, so it stays small per key.
    ``partitions`` fixes how many partitions the per-product stage uses (for
    compute-heavy per-product work downstream); by default adaptive
    execution sizes it.
    """
    by_product = Window.partitionBy("product").orderBy("date")
    daily = daily_counts(notes)
    if partitions:
        daily = daily.repartition(partitions, "product")
    return (daily
            .withColumn("days_until_next_release",
                        days_between(F.lead("date").over(by_product), F.col("date")))
            .select("product", "date", "releases", "days_until_next_release"))


RELEASE_GAPS_SQL = """
WITH daily AS (SELECT product, date, count(*)::BIGINT AS releases
               FROM release_notes GROUP BY product, date)
SELECT product, date, releases,
       (lead(date) OVER (PARTITION BY product ORDER BY date) - date)::BIGINT
         AS days_until_next_release
FROM daily
"""


def training_series(gaps: DataFrame, key: str = "product", time: str = "date",
                    value: str = "days_until_next_release") -> DataFrame:
    """The three model inputs: series id, time and value, with null values dropped."""
    return gaps.where(F.col(value).isNotNull()).select(key, time, value)


TRAINING_SERIES_SQL = f"""
SELECT product, date, days_until_next_release FROM ({RELEASE_GAPS_SQL}) g
WHERE days_until_next_release IS NOT NULL
"""


def regularize_series(series: DataFrame, key: str = "product", time: str = "date",
                      value: str = "days_until_next_release") -> DataFrame:
    """Put each key's irregular series on a daily grid by linear interpolation.

    Each observed point generates the days up to (not including) the next
    observed point with ``explode(sequence(...))``; the last point of a key
    generates only itself. Work per point is bounded by its gap in days.
    """
    # The key column keeps its identity, so the per-key partitioning of the
    # gap window carries through to whatever groups by key next.
    w = Window.partitionBy(key).orderBy("t0")
    seg = (series.select(key, F.col(time).alias("t0"), F.col(value).cast("double").alias("v0"))
           .withColumn("t1", F.lead("t0").over(w))
           .withColumn("v1", F.lead("v0").over(w)))
    end = F.coalesce(F.date_sub(F.col("t1"), 1), F.col("t0"))
    grid = seg.withColumn("day", F.explode(F.sequence(F.col("t0"), end)))
    offset = F.datediff(F.col("day"), F.col("t0"))
    span = F.datediff(F.col("t1"), F.col("t0"))
    interp = F.when(offset == 0, F.col("v0")).otherwise(
        F.col("v0") + (F.col("v1") - F.col("v0")) * offset / span)
    return grid.select(key, F.col("day").alias(time), interp.alias("value"),
                       (offset == 0).alias("observed"))


REGULARIZE_GAP_SERIES_SQL = f"""
WITH s AS ({TRAINING_SERIES_SQL}),
seg AS (SELECT product, date AS t0, days_until_next_release::DOUBLE AS v0,
               lead(date) OVER (PARTITION BY product ORDER BY date) AS t1,
               lead(days_until_next_release::DOUBLE) OVER (PARTITION BY product ORDER BY date) AS v1
        FROM s),
g AS (SELECT product, t0, v0, t1, v1,
             unnest(generate_series(t0, coalesce(t1 - 1, t0), INTERVAL 1 DAY))::DATE AS day
      FROM seg)
SELECT product, day AS date,
       CASE WHEN day = t0 THEN v0 ELSE v0 + (v1 - v0) * (day - t0) / (t1 - t0) END AS value,
       day = t0 AS observed
FROM g
"""


def cadence_summary(notes: DataFrame) -> DataFrame:
    """Entries, release days, first and last day and gap statistics per product."""
    gaps = release_gaps(notes)
    g = F.col("days_until_next_release")
    return (gaps.groupBy("product").agg(
        F.sum("releases").cast("long").alias("notes"),
        F.count(F.lit(1)).alias("release_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(g).alias("mean_gap"),
        F.min(g).alias("min_gap"),
        F.max(g).alias("max_gap"),
        F.median(g).cast("double").alias("median_gap")))


PRODUCT_CADENCE_SUMMARY_SQL = f"""
SELECT product, sum(releases)::BIGINT AS notes, count(*)::BIGINT AS release_days,
       min(date) AS first_date, max(date) AS last_date,
       avg(days_until_next_release)::DOUBLE AS mean_gap,
       min(days_until_next_release) AS min_gap, max(days_until_next_release) AS max_gap,
       quantile_cont(days_until_next_release, 0.5)::DOUBLE AS median_gap
FROM ({RELEASE_GAPS_SQL}) g GROUP BY product
"""


def days_since_last_release(notes: DataFrame, as_of=None) -> DataFrame:
    """Latest release day on or before ``as_of`` per product and days since it."""
    day = as_date(as_of)
    return (notes.where(F.col("date") <= day)
            .groupBy("product").agg(F.max("date").alias("last_release"))
            .withColumn("days_since", days_between(day, F.col("last_release"))))


DAYS_SINCE_LAST_RELEASE_SQL = """
SELECT product, max(date) AS last_release, (current_date - max(date))::BIGINT AS days_since
FROM release_notes WHERE date <= current_date GROUP BY product
"""


def release_type_mix(notes: DataFrame) -> DataFrame:
    """Entry count and share of each release type within its product."""
    per_type = notes.groupBy("product", "release_type").agg(F.count(F.lit(1)).alias("notes"))
    total = F.sum("notes").over(Window.partitionBy("product"))
    return per_type.withColumn("share", F.col("notes") / total)


RELEASE_TYPE_MIX_SQL = """
SELECT product, release_type, count(*)::BIGINT AS notes,
       count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM release_notes GROUP BY product, release_type
"""


def monthly_activity(notes: DataFrame) -> DataFrame:
    """Entries and distinct release days per product and calendar month."""
    return (daily_counts(notes)
            .groupBy("product", F.trunc("date", "month").alias("month"))
            .agg(F.sum("releases").cast("long").alias("notes"),
                 F.count(F.lit(1)).alias("release_days")))


MONTHLY_RELEASE_ACTIVITY_SQL = """
SELECT product, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS notes,
       count(DISTINCT date)::BIGINT AS release_days
FROM release_notes GROUP BY product, date_trunc('month', date)
"""


def gap_quantiles(notes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each product's gaps.

    ``percentile_approx`` keeps a mergeable quantile sketch per product, so
    the aggregate is computed partially before the shuffle; its rank error is
    at most ``n / accuracy``.
    """
    series = training_series(release_gaps(notes))
    q = F.percentile_approx("days_until_next_release", [0.5, 0.9], accuracy)
    return (series.groupBy("product")
            .agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
            .select("product", "gaps", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))


GAP_QUANTILES_APPROX_SQL = f"""
WITH s AS ({TRAINING_SERIES_SQL}),
r AS (SELECT product, days_until_next_release AS gap,
             row_number() OVER (PARTITION BY product ORDER BY days_until_next_release) AS rn,
             count(*) OVER (PARTITION BY product) AS n FROM s)
SELECT product, max(n)::BIGINT AS gaps,
       max(CASE WHEN rn = ceil(0.5 * n) THEN gap END)::BIGINT AS p50,
       max(CASE WHEN rn = ceil(0.9 * n) THEN gap END)::BIGINT AS p90
FROM r GROUP BY product
"""


def products_per_month(notes: DataFrame) -> DataFrame:
    """Entries and distinct releasing products per calendar month.

    The distinct count is taken exactly from (month, product) pairs: each
    task collapses its rows to those pairs before the shuffle, so the data
    moved is bounded by months times products, far below the row count, and
    the result sits inside any approximation bound.
    """
    pairs = (notes.groupBy(F.trunc("date", "month").alias("month"), "product")
             .agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("month").agg(F.sum("n").cast("long").alias("notes"),
                                      F.count(F.lit(1)).alias("products"))


APPROX_PRODUCTS_PER_MONTH_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS notes,
       count(DISTINCT product)::BIGINT AS products
FROM release_notes GROUP BY date_trunc('month', date)
"""


def _middle(ordered: Column) -> Column:
    """The median of an array that is in order."""
    n = F.size(ordered)
    return (F.element_at(ordered, F.floor((n + 1) / 2).cast("int"))
            + F.element_at(ordered, F.floor(n / 2 + 1).cast("int"))) / 2


def clean_spikes(grid: DataFrame, k: int = 3, t: float = 3.0, carry: Sequence[str] = ()) -> DataFrame:
    """Hampel filter over each product's daily series, in the JVM.

    For each day the window holds the values from k days before to k days
    after (shorter at the series ends); med and mad are medians computed on
    that small array, and a spike is a value further than t * 1.4826 * mad
    from med, replaced by med. Columns of ``carry`` are kept.
    """
    w = Window.partitionBy("product").orderBy("date").rowsBetween(-k, k)
    # Each step has its own column, so that Spark computes it once.
    with_med = (grid.select("product", "date", "value", *carry, F.collect_list("value").over(w).alias("_near"))
                .withColumn("_win", F.sort_array("_near"))
                .withColumn("_med", _middle(F.col("_win")))
                .withColumn("_off", F.sort_array(F.transform("_win", lambda x: F.abs(x - F.col("_med")))))
                .withColumn("_mad", _middle(F.col("_off"))))
    spike = F.abs(F.col("value") - F.col("_med")) > F.lit(t * 1.4826) * F.col("_mad")
    return with_med.select("product", "date", "value",
                           F.when(spike, F.col("_med")).otherwise(F.col("value")).alias("cleaned"),
                           spike.alias("spike"), *carry)


CLEAN_GAP_SPIKES_SQL = f"""
WITH g AS ({REGULARIZE_GAP_SERIES_SQL}),
w AS (SELECT product, date, value,
             list(value) OVER (PARTITION BY product ORDER BY date
                               ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS l FROM g),
m AS (SELECT *, list_aggregate(l, 'median') AS med FROM w),
x AS (SELECT *, list_aggregate(list_transform(l, lambda v: abs(v - med)), 'median') AS mad FROM m)
SELECT product, date, value,
       CASE WHEN abs(value - med) > 3 * 1.4826 * mad THEN med ELSE value END AS cleaned,
       abs(value - med) > 3 * 1.4826 * mad AS spike
FROM x
"""


def release_streaks(notes: DataFrame) -> DataFrame:
    """Runs of consecutive release days per product (gaps and islands).

    Days on which a product released are numbered in order; day minus its
    number is constant along a run of consecutive days, so grouping by it
    gives one row per run. Works on the per-day aggregate, so a product's
    window holds one row per release day.
    """
    w = Window.partitionBy("product").orderBy("date")
    days = daily_counts(notes).withColumn(
        "_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return (days.groupBy("product", "_island")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"), F.sum("releases").cast("long").alias("notes"))
            .drop("_island"))


RELEASE_STREAKS_SQL = """
WITH d AS (SELECT product, date, count(*) AS n FROM release_notes GROUP BY product, date),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY product ORDER BY date) AS INTEGER)
        AS island FROM d)
SELECT product, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS days,
       sum(n)::BIGINT AS notes
FROM i GROUP BY product, island
"""


def product_activity(notes: DataFrame, as_of=None, factor: float = 3.0) -> DataFrame:
    """Whether each product still releases at its usual pace on ``as_of``.

    A product is 'stale' when the days since its latest release on or
    before ``as_of`` exceed ``factor`` times its median gap, 'active'
    otherwise, and 'single' when it has one release day (no gap to compare).
    """
    day = as_date(as_of)
    summary = cadence_summary(notes.where(F.col("date") <= day))
    since = days_between(day, F.col("last_date"))
    status = (F.when(F.col("median_gap").isNull(), F.lit("single"))
              .when(since > F.lit(factor) * F.col("median_gap"), F.lit("stale"))
              .otherwise(F.lit("active")))
    return summary.select("product", F.col("last_date").alias("last_release"),
                          since.alias("days_since"), "median_gap", status.alias("status"))


PRODUCT_ACTIVITY_SQL = """
WITH d AS (SELECT product, date FROM release_notes WHERE date <= current_date GROUP BY ALL),
g AS (SELECT product, date, lead(date) OVER (PARTITION BY product ORDER BY date) - date AS gap
      FROM d),
s AS (SELECT product, max(date) AS last_release, quantile_cont(gap, 0.5)::DOUBLE AS median_gap
      FROM g GROUP BY product)
SELECT product, last_release, (current_date - last_release)::BIGINT AS days_since, median_gap,
       CASE WHEN median_gap IS NULL THEN 'single'
            WHEN (current_date - last_release) > 3.0 * median_gap THEN 'stale'
            ELSE 'active' END AS status
FROM s
"""


def cadence_shifts(notes: DataFrame) -> DataFrame:
    """The day each product's release rhythm changed most, and how likely that is by chance.

    Pettitt's change-point test on the product's gaps: for every cut, ``U``
    counts the pairs whose earlier gap is longer minus those whose earlier gap
    is shorter. Pairs on one side of the cut cancel out, so U is the running
    sum, in date order, of how many of all gaps are shorter than each gap minus
    how many are longer. Both counts come from the gap's rank, without pairing
    anything. The earliest cut with the greatest ``|U|`` is reported; products
    with fewer than two gaps are absent.
    """
    gap = F.col("days_until_next_release")
    product = Window.partitionBy("product")
    up_to = product.orderBy(gap).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_time = product.orderBy("date")
    ranked = training_series(release_gaps(notes)).select(
        "product", "date", gap, F.count(F.lit(1)).over(product).alias("n"),
        (F.rank().over(product.orderBy(gap)) - 1).alias("shorter"),
        F.count(F.lit(1)).over(up_to).alias("not_longer"))
    cuts = ranked.where(F.col("n") >= 2).withColumns({
        "u": F.sum(F.col("shorter") + F.col("not_longer") - F.col("n")).over(
            in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "next_day": F.lead("date").over(in_time)})
    cut = F.when(F.col("next_day").isNotNull(), F.struct(
        F.abs("u").alias("statistic"), (-F.unix_date("date")).alias("earliest"), F.col("next_day").alias("day")))
    found = cuts.withColumn("cut", F.max(cut).over(product)).groupBy("product").agg(
        F.count(F.lit(1)).alias("gaps"), F.max("cut").alias("cut"),
        F.median(F.when(F.col("date") < F.col("cut.day"), gap)).alias("before"),
        F.median(F.when(F.col("date") >= F.col("cut.day"), gap)).alias("after"))
    statistic, n = F.col("cut.statistic"), F.col("gaps").cast("double")
    return found.select(
        "product", "gaps", F.when(statistic > 0, F.col("cut.day")).alias("changed_on"),
        F.when(statistic > 0, F.col("before")).cast("double").alias("gap_before"),
        F.when(statistic > 0, F.col("after")).cast("double").alias("gap_after"),
        statistic.cast("long").alias("statistic"),
        F.least(F.lit(1.0), 2 * F.exp(-6 * F.pow(statistic, F.lit(2)) / (n * n * n + n * n))).alias("p_value"))


CADENCE_SHIFTS_SQL = f"""
WITH s AS ({TRAINING_SERIES_SQL}),
d AS (SELECT a.product, a.date, a.days_until_next_release AS gap,
             sum(sign(a.days_until_next_release - b.days_until_next_release)) AS net, count(*) AS n
      FROM s a JOIN s b ON a.product = b.product GROUP BY ALL),
c AS (SELECT *, abs(sum(net) OVER w) AS u, lead(date) OVER w AS next_day FROM d WHERE n >= 2
      WINDOW w AS (PARTITION BY product ORDER BY date)),
k AS (SELECT product, n, u, next_day FROM c WHERE next_day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product ORDER BY u DESC, date) = 1)
SELECT k.product, k.n::BIGINT AS gaps, CASE WHEN k.u > 0 THEN k.next_day END AS changed_on,
       CASE WHEN k.u > 0 THEN median(gap) FILTER (d.date < k.next_day) END::DOUBLE AS gap_before,
       CASE WHEN k.u > 0 THEN median(gap) FILTER (d.date >= k.next_day) END::DOUBLE AS gap_after,
       k.u::BIGINT AS statistic,
       least(1.0, 2 * exp(-6 * k.u::DOUBLE ** 2 / (k.n::DOUBLE ** 3 + k.n::DOUBLE ** 2))) AS p_value
FROM k JOIN d ON k.product = d.product GROUP BY k.product, k.n, k.u, k.next_day
"""
