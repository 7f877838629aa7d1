"""Serving tables: snapshots replaced in full, JSON documents, and the protected
upsert of alerts that keeps every status people set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens.storage import matching_names, path_exists


ALERT_KEY = ("slot", "period", "alert_type")
PROTECTED = ("alert_id", "alert_status")
ALERT_COLUMNS = (
    "alert_id",
    "slot",
    "period",
    "alert_type",
    "revenue_deviation_pct",
    "revenue_residual",
    "failures_in_slot",
    "impacted_subscribers",
    "retrying_subscribers",
    "dominant_cause",
    "dominant_cause_share_pct",
    "out_of_range",
    "failure_rate_actual",
    "failure_rate_forecast",
    "failure_rate_residual",
    "alert_status",
)
ALERT_TYPES = {
    "alert_id": "string",
    "slot": "timestamp",
    "period": "string",
    "alert_type": "string",
    "revenue_deviation_pct": "double",
    "revenue_residual": "double",
    "failures_in_slot": "bigint",
    "impacted_subscribers": "bigint",
    "retrying_subscribers": "bigint",
    "dominant_cause": "string",
    "dominant_cause_share_pct": "double",
    "out_of_range": "int",
    "failure_rate_actual": "double",
    "failure_rate_forecast": "double",
    "failure_rate_residual": "double",
    "alert_status": "string",
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    return df.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cast_to(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Select ``types``' columns in order under their declared types (missing ones null)."""
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    )


def one_per_id(df: DataFrame, id_column: str | None) -> DataFrame:
    """Keep one row per id, deterministically (the largest row wins); rows without an id all stay."""
    if id_column is None:
        return df
    w = Window.partitionBy(id_column).orderBy(*[F.desc_nulls_last(c) for c in df.columns if c != id_column])
    with_id = df.filter(F.col(id_column).isNotNull())
    kept = with_id.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return kept.unionByName(df.filter(F.col(id_column).isNull()))


def live_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest finished version of a published table.

    Versions are folders ``v00001``, ``v00002``, ... beside a folder ``live`` with one marker for
    each finished version. Neither is ever written over, so a run that dies while writing leaves
    the last finished version in place.
    """
    finished = [m for m in matching_names(spark, f"{table_dir}/live/v*") if path_exists(spark, f"{table_dir}/live/{m}/_SUCCESS")]
    return max(finished, default=None)


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write the next version of a published table, then mark it as finished; returns its name."""
    started = matching_names(df.sparkSession, f"{table_dir}/v*")
    name = f"v{int(started[-1][1:]) + 1 if started else 1:05d}"
    write_rows(df, f"{table_dir}/{name}")
    mark_finished(df.sparkSession, table_dir, name)
    return name


def write_rows(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def mark_finished(spark: SparkSession, table_dir: str, name: str) -> None:
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{table_dir}/live/{name}")


def read_published(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """A published table as the last finished run left it; none if there was no such run."""
    name = live_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/{name}") if name else None


def publish_snapshot(df: DataFrame, path: str, id_column: str | None = None) -> DataFrame:
    """Replace the serving table at ``path`` in full and return it as read back."""
    name = write_version(one_per_id(nan_to_null(df), id_column), path)
    return df.sparkSession.read.parquet(f"{path}/{name}")


def alert_id(slot: Column, period: Column, alert_type: Column) -> Column:
    """``<slot yyyy-MM-ddTHH:mm:ss>_<period>_<alert type, or None>``."""
    return F.concat_ws(
        "_",
        F.date_format(slot, "yyyy-MM-dd'T'HH:mm:ss"),
        period,
        F.coalesce(alert_type, F.lit("None")),
    )


def upsert_protected(
    stored: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str] = ALERT_KEY,
    protected: Sequence[str] = PROTECTED,
) -> DataFrame:
    """Merge a batch of alerts into the stored table.

    Keys compare null-safely (a null alert type equals null). A key only in the
    store keeps its row; a key only in the batch is inserted whole with a fresh
    id; a key in both takes every batch value, nulls included, except the
    protected columns, which keep their stored values.
    """
    new = cast_to(nan_to_null(batch).withColumn("alert_id", alert_id(*[F.col(k) for k in ALERT_KEY])), ALERT_TYPES)
    new = new.dropDuplicates(list(key))
    if stored is None:
        return new
    old = cast_to(nan_to_null(stored), ALERT_TYPES)
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in ALERT_COLUMNS], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in ALERT_COLUMNS], F.lit(True).alias("_in_new"))
    cond = None
    for k in key:
        c = o[f"o_{k}"].eqNullSafe(n[f"n_{k}"])
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    cols = []
    for c in ALERT_COLUMNS:
        if c in protected:
            cols.append(F.when(in_old, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c))
        else:
            cols.append(F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c))
    return j.select(*cols)


def write_upsert(
    spark: SparkSession, table_dir: str, batch: DataFrame, seed: DataFrame | None = None
) -> tuple[DataFrame, str]:
    """Merge ``batch`` into the table kept under ``table_dir`` and publish a new snapshot.

    The merge reads the table as the last finished run left it (or ``seed`` when there is none;
    with neither it creates the table) and writes the next version.
    """
    stored = read_published(spark, table_dir)
    target = write_version(upsert_protected(seed if stored is None else stored, batch), table_dir)
    return spark.read.parquet(f"{table_dir}/{target}"), target


def to_documents(df: DataFrame, id_column: str) -> DataFrame:
    """One JSON document per row: every column a member, timestamps ISO without zone,
    null and NaN as explicit JSON null."""
    clean = nan_to_null(df)
    doc = F.to_json(
        F.struct(*[F.col(c) for c in clean.columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss", "ignoreNullFields": "false"},
    )
    return clean.select(F.col(id_column), doc.alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as newline-delimited JSON text files."""
    docs.select("document").write.mode("overwrite").text(path)


OFFER_DAILY_TYPES = {
    "date": "date",
    "offer_code": "string",
    "offer_name": "string",
    "attempts": "bigint",
    "successes": "bigint",
    "failures": "bigint",
    "success_rate": "double",
    "revenue": "double",
}


def tagged_union(parts: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Union DataFrames by name, tagging each with a column value, missing columns null."""
    out = None
    for column, value, df in parts:
        tagged = df.withColumn(column, F.lit(value))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


__all__ = [
    "ALERT_KEY",
    "PROTECTED",
    "ALERT_TYPES",
    "nan_to_null",
    "cast_to",
    "one_per_id",
    "publish_snapshot",
    "alert_id",
    "upsert_protected",
    "write_upsert",
    "to_documents",
    "write_documents",
    "OFFER_DAILY_TYPES",
    "tagged_union",
]
