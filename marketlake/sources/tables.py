"""Reading the landed tables.

Each landed dataset is one Parquet dataset under a root folder, named
``<root>/<table>.parquet``. Readers select only the columns a job uses so the
scan's ``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import paths

TABLES = (
    "broker_bars",
    "broker_intraday",
    "vendor_daily",
    "crsp_daily",
    "macro_obs",
    "macro_groups",
    "universe_members",
    "constituents",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table; a missing dataset raises ``FileNotFoundError``."""
    path = table_path(root, name)
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"dataset not found: {path}")
    return spark.read.parquet(path)
