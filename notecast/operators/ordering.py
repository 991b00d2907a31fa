"""Newest-first ordering of notes without a single-partition sort.

A rank over the whole table ("1 + rows strictly before this one") would
normally be a window with no partition, which moves every row into one
task. Instead the order key is split into levels -- day, product, page,
position -- and each level's offset is the sum of the row counts of its
earlier siblings. Level one is a window over distinct days (bounded by the
calendar); every deeper level is a window partitioned by the levels above
it over already aggregated keys, so no task ever holds more than one
page-day of keys, however skewed the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _zero(dtype):
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    raise TypeError(f"cannot order by a column of type {dtype.simpleString()}")


def with_sort_keys(df: DataFrame, names: list[str]) -> DataFrame:
    """Add, per column, a null flag and a null-free value (``c__n``, ``c__v``).

    Equality on the pair is null-safe equality on the column, and ordering by
    (flag, value) puts nulls last; both are non-null, so joins on them are
    plain equi-joins whose hash partitioning later windows can reuse.
    """
    return df.withColumns({
        **{f"{n}__n": F.col(n).isNull() for n in names},
        **{f"{n}__v": F.coalesce(F.col(n), _zero(df.schema[n].dataType)) for n in names},
    })


def _sort_key_names(names: list[str]) -> list[str]:
    return [c for n in names for c in (f"{n}__n", f"{n}__v")]


def level_offsets(rows: DataFrame, levels: list) -> DataFrame:
    """Offset of every distinct key: the number of all rows ordered before it.

    ``levels`` lists the order columns from the most significant, grouped into
    levels: each entry is a (column, descending) pair or a list of them. Nulls
    sort last. Rows are counted once by the whole key; each level above sums the
    counts of the one below it, so ``rows`` is read once and the shuffle of
    its counts is used again. Downwards, a level receives its parent's offset
    through an equi-join on the parent's key and adds a running sum over its
    siblings. Returns the sort-key columns of ``with_sort_keys`` for every
    order column, plus ``offset``.
    """
    groups = [level if isinstance(level, list) else [level] for level in levels]
    names = [[name for name, _ in group] for group in groups]
    prefixes = [_sort_key_names(sum(names[:i + 1], [])) for i in range(len(groups))]
    counts = [with_sort_keys(rows, sum(names, [])).groupBy(*prefixes[-1]).agg(F.count(F.lit(1)).alias("_w"))]
    for prefix in reversed(prefixes[:-1]):
        counts.insert(0, counts[0].groupBy(*prefix).agg(F.sum("_w").alias("_w")))
    offsets = None
    for i, group in enumerate(groups):
        parent = prefixes[i - 1] if i else []
        level = counts[i].join(offsets, parent, "inner") if i else counts[i].withColumn("offset", F.lit(0).cast("long"))
        order = [key for name, descending in group for key in (
            F.col(f"{name}__n").asc(), F.col(f"{name}__v").desc() if descending else F.col(f"{name}__v").asc())]
        before = F.sum("_w").over(Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
        offsets = level.select(*prefixes[i], (F.col("offset") + F.coalesce(before, F.lit(0))).cast("long").alias("offset"))
    return offsets


# Newest-first order in three levels: the day (bounded by the calendar), the
# product within the day, and the page position within the product-day
# (bounded by how many entries a page lists).
NEWEST_FIRST = [("date", True), ("product", False), [("page_id", False), ("pos", False)]]
NEWEST_FIRST_COLUMNS = ["date", "product", "page_id", "pos"]


def newest_first(notes: DataFrame) -> DataFrame:
    """Every row plus ``rank`` = 1 + rows strictly before it, newest first.

    Order: date descending, then product, page_id and pos ascending, nulls
    last. Rows equal in all four share a rank (1, 1, 3).
    """
    names = NEWEST_FIRST_COLUMNS
    offsets = level_offsets(notes.select(*names), NEWEST_FIRST)
    ranked = with_sort_keys(notes, names).join(offsets, _sort_key_names(names), "inner")
    return (ranked.withColumn("rank", F.col("offset") + 1)
            .select(*notes.columns, "rank"))


NEWEST_FIRST_NOTES_SQL = """
SELECT *, rank() OVER (ORDER BY date DESC NULLS LAST, product ASC NULLS LAST,
                       page_id ASC NULLS LAST, pos ASC NULLS LAST)::BIGINT AS rank
FROM release_notes
"""


def first_appearances(notes: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with ``first``, which sorts like their earliest row in newest-first order."""
    return notes.groupBy(column).agg(F.min(F.struct(
        F.coalesce(-F.unix_date("date"), F.lit(2 ** 31 - 2)).alias("day"), F.col("product").alias("by"), F.col("page_id").isNull().alias("no_page"),
        "page_id", F.col("pos").isNull().alias("no_pos"), "pos")).alias("first"))


def numbered_in_order(appearances: DataFrame, column: str) -> DataFrame:
    """Values with their ``position`` from 1; ties go by the value.

    The window has no partition: it sees one row for each value, which is as
    many as a chart's axis or legend lists.
    """
    position = F.row_number().over(Window.orderBy("first", column)).cast("long")
    return appearances.select(column, position.alias("position"))


def first_appearance_order(notes: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` numbered by their earliest row in newest-first order."""
    return numbered_in_order(first_appearances(notes, column), column)


RELEASE_TYPE_ORDER_SQL = """
WITH r AS (
  SELECT release_type,
         row_number() OVER (ORDER BY date DESC, product ASC NULLS LAST, page_id ASC NULLS LAST,
                                     pos ASC NULLS LAST, release_type) AS rn
  FROM release_notes)
SELECT release_type, row_number() OVER (ORDER BY min(rn))::BIGINT AS position
FROM r GROUP BY release_type
"""

PRODUCT_ORDER_SQL = """
SELECT product, row_number() OVER (ORDER BY max(date) DESC, product)::BIGINT AS position
FROM release_notes GROUP BY product
"""


def timeline_viewport(notes: DataFrame, n: int = 101) -> DataFrame:
    """Start at the n-th newest row's date (earliest date with fewer rows), end at the newest.

    Works on per-day counts, so only distinct days reach the final window.
    """
    per_day = notes.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.withColumn("cum", F.sum("n").over(w))
    return cum.agg(
        F.coalesce(F.max(F.when(F.col("cum") >= n, F.col("date"))), F.min("date"))
        .alias("start_date"),
        F.max("date").alias("end_date"))


TIMELINE_VIEWPORT_SQL = """
WITH d AS (SELECT date, count(*) AS n FROM release_notes GROUP BY date),
c AS (SELECT date, sum(n) OVER (ORDER BY date DESC ROWS UNBOUNDED PRECEDING) AS cum FROM d)
SELECT coalesce(max(CASE WHEN cum >= 101 THEN date END), min(date)) AS start_date,
       max(date) AS end_date FROM c
"""
