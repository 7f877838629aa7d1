"""Access to the input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "cdr_lines",
    "offer_catalogue",
    "error_codes",
    "cause_classes",
    "incidents",
    "alert_index",
    "alert_batch",
)


@dataclass
class TableSet:
    """The Parquet tables of a folder, each stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.table(name)
        raise AttributeError(name)
