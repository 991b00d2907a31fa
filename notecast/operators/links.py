"""Checking that links to release notes still lead somewhere."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecast.functions.columns import strip_space
from notecast.functions.html_nodes import element_ids
from notecast.operators.snapshots import likely_among, newest_listed, newest_snapshot_keys


def page_anchors(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distinct (address, anchor) pairs of the chosen snapshots, one for each element id."""
    def walk(batches):
        for batch in batches:
            ids = [element_ids(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("snapshot_id"), pa.array(ids, pa.list_(pa.string()))],
                                             ["snapshot_id", "ids"])

    found = likely_among(pages.select("snapshot_id", "html"), chosen).mapInArrow(walk, "snapshot_id long, ids array<string>")
    return found.join(chosen.select("snapshot_id", "url"), "snapshot_id").select(
        strip_space(F.col("url")).alias("address"), F.explode("ids").alias("anchor")).distinct()


def link_status(notes: DataFrame, manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per distinct hyperlink of the notes: their number and the link's status.

    'unlisted': no listed page has the address; 'not_fetched': none of those
    that have it was fetched; 'ok': the link has no anchor or the newest copy
    of one of the pages has an element with that id; 'broken' otherwise.
    """
    link = F.col("hyperlink")
    anchor = F.when(link.contains("#"), F.substring_index(link, "#", -1)).otherwise(F.lit(""))
    address = F.when(link.contains("#"), F.left(link, F.char_length(link) - F.char_length(anchor) - 1)).otherwise(link)
    links = notes.groupBy("hyperlink").agg(F.count(F.lit(1)).alias("notes")).withColumns(
        {"address": address, "anchor": anchor})
    fetched = newest_snapshot_keys(pages).select("page_id", F.lit(True).alias("fetched"))
    listed = (manifest.select("page_id", strip_space(F.col("url")).alias("address"))
              .join(fetched, "page_id", "left")
              .groupBy("address").agg(F.bool_or(F.coalesce("fetched", F.lit(False))).alias("fetched")))
    anchors = page_anchors(pages, newest_listed(manifest, pages)).withColumn("found", F.lit(True))
    status = (F.when(F.col("fetched").isNull(), F.lit("unlisted"))
              .when(~F.col("fetched"), F.lit("not_fetched"))
              .when((F.col("anchor") == "") | F.col("found"), F.lit("ok"))
              .otherwise(F.lit("broken")))
    return (links.join(listed, "address", "left").join(anchors, ["address", "anchor"], "left")
            .select("hyperlink", "notes", status.alias("status")))
