"""Raw call-record lines: nine ';'-separated text fields, no header, no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_FIELDS = (
    "timestamp",
    "service_class",
    "subscriber",
    "offer",
    "price",
    "result_code",
    "msg",
    "short_code",
    "parameters",
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def split_cdr_lines(lines: DataFrame, keep_origin: bool = True) -> DataFrame:
    """Split each raw ``line`` into the nine text fields.

    Texts are kept exactly (no trimming, case kept, 'NA' stays text); a line cut
    short gets '' for its missing fields, never null. With ``keep_origin`` the
    ``source_file`` and ``line_no`` columns are carried through.
    """
    parts = F.split(F.col("line"), ";", -1)
    fields = [F.coalesce(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(RAW_FIELDS)]
    origin = [F.col("source_file"), F.col("line_no")] if keep_origin else []
    return lines.select(*origin, *fields)


def read_cdr_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``*.cdr`` text files (a path or glob) as raw lines.

    Each row carries the file name it came from; text files give no line
    position, so ``line_no`` is null. Feed the result to :func:`split_cdr_lines`.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
