"""Streaming jobs run to the end of the landings available now.

Each run takes a fresh work folder under the shared root for its state,
checkpoint and outputs; pass ``work`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import fresh_folder
from marketlake.streaming import daily, landings


def bars_upsert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bar table kept current by upserting every landing by ticker and date."""
    return landings.bars_upsert_stream(spark, root, work or fresh_folder(spark, "bars_upsert_stream"))


def daily_validation_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Findings per trading day, revised as late landings arrive."""
    return daily.daily_validation_stream(spark, root, work or fresh_folder(spark, "daily_validation_stream"))


def daily_update_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Production set maintained by the daily update as landings arrive."""
    return daily.daily_update_stream(spark, root, work or fresh_folder(spark, "daily_update_stream"))
