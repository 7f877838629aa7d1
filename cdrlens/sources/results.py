"""CSV hand-off of result tables: written with a header, read back under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
# Null marker: CSV cannot tell a null from an empty text otherwise.
NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row, replacing ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", NULL_MARKER)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header under ``schema``: dates and timestamps parse back,
    the null marker gives null, empty text stays empty and counts stay integers."""
    return (
        spark.read.option("header", True)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", NULL_MARKER)
        .schema(schema)
        .csv(path)
    )
