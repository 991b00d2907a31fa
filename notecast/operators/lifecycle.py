"""What the notes say about the life of a product's features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The stages of a feature's life as notes word them, from first to last, and the column of each one's day.
STAGES = {
    "in preview": "preview_on",
    "generally available": "available_on",
    "deprecated": "deprecated_on",
    "no longer supported": "removed_on",
}
# After a "the": the feature up to the first "is" that a stage follows.
STATEMENT = rf"(?iU)^ ([^.]+?) is ({'|'.join(STAGES)})\b"


def stage_statements(notes: DataFrame) -> DataFrame:
    """``product``, ``date``, ``feature`` and ``stage`` for each "the ... is ..." of a description.

    White space of any kind and length counts as one space. A feature's name
    has no full stop and neither the word "the" nor "is", so each part of the
    text between two "the" states one stage at most.
    """
    text = F.regexp_replace("description", r"(?U)\s+", " ")
    # The first part stands before any "the".
    parts = F.slice(F.split(text, r"(?iU)\bthe\b"), F.lit(2), F.lit(2**31 - 1))
    return (notes.select("product", "date", F.explode(parts).alias("part"))
            .select("product", "date", F.regexp_extract("part", STATEMENT, 1).alias("feature"),
                    F.lower(F.regexp_extract("part", STATEMENT, 2)).alias("stage"))
            .where((F.col("feature") != "") & ~F.regexp_like("feature", F.lit(r"(?iU)\bis\b"))))


def feature_lifecycle(notes: DataFrame) -> DataFrame:
    """Per product and feature, the earliest day of each stage and the stage stated last.

    Of stages stated on the same last day, the later in a feature's life counts.
    """
    order = F.array_position(F.array(*map(F.lit, STAGES)), F.col("stage"))
    firsts = [F.min(F.when(F.col("stage") == stage, F.col("date"))).alias(day) for stage, day in STAGES.items()]
    return (stage_statements(notes).groupBy("product", "feature")
            .agg(*firsts, F.max_by("stage", F.struct("date", order)).alias("stage")))
