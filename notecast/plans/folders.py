"""Where jobs keep their stored state: below the session's shared checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecast.operators import timeline
from notecast.session import checkpoint_root


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def state_dir(spark: SparkSession, data_dir: str, kind: str, root: str | None = None) -> str:
    """A folder for one job's stored state, distinct per input folder."""
    base = root or checkpoint_root(spark)
    return f"{base}/{kind}/{_tag(data_dir)}"


def namespace_for(data_dir: str, prefix: str = "cadence") -> str:
    """A catalog namespace for the tables and views derived from one input folder."""
    return f"{prefix}_{_tag(data_dir)}"


def forecast_requests(spark: SparkSession, folder: str):
    """A function that tells the forecast job, through a table in ``folder``, that notes were written."""
    def request(written) -> None:
        spark.range(1).select(F.lit(str(written)).alias("written"), F.current_timestamp().alias("at")).write.mode(
            "append").parquet(folder)
    return request


def quarantine_unknown_products(rows: DataFrame, catalog: DataFrame, folder: str) -> None:
    """Write the rows whose product the catalog lacks to ``folder`` (replacing it)."""
    timeline.missing_from_catalog(rows, catalog).write.mode("overwrite").parquet(folder)
