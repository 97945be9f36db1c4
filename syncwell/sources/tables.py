"""Named tables stored as parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Message rows of a topic table, in column order.
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
POSITION = ["topic", "partition", "offset"]


def path_of(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` of ``folder``."""
    return spark.read.parquet(path_of(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).crm_records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._loaded:
            self._loaded[name] = load(self.spark, self.folder, name)
        return self._loaded[name]
