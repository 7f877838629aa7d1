"""Cleaning and enrichment of raw record fields into the clean fact table.

Order of work: drop repeated lines on the nine raw texts, type the fields,
classify events by message, pseudonymise subscribers, name offers and
describe failures. All steps are built-in expressions or broadcast lookups of
small dictionaries, so the only shuffle is the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.functions.expressions import (
    checked_timestamp,
    classify_event,
    day_of,
    hmac_sha256_hex,
    lenient_timestamp,
    parse_price,
    parse_result_code,
)
from cdrlens.operators.joins import broadcast_checked
from cdrlens.sources.cdr import RAW_FIELDS

CLEAN_COLUMNS = (
    "ts",
    "service_class",
    "subscriber",
    "offer",
    "price",
    "result_code",
    "msg",
    "short_code",
    "parameters",
    "event_type",
    "offer_name",
    "error_description",
    "date",
)


def dedupe_records(fields: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine raw texts, with ``n_copies``.

    Partial aggregation collapses copies inside each map task before the
    shuffle, so even a line repeated millions of times sends one row per task.
    """
    return fields.groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("n_copies"))


def drop_repeated_lines(fields: DataFrame) -> DataFrame:
    """Keep one line of each set whose nine raw texts are equal, across files."""
    return fields.select(*RAW_FIELDS).dropDuplicates(list(RAW_FIELDS))


def parse_fields(records: DataFrame, strict: bool = True) -> DataFrame:
    """Type the raw texts: timestamp, price and result code; other fields unchanged.

    With ``strict`` a non-empty timestamp that does not parse fails the job, even if
    nothing reads the timestamp; otherwise it becomes null (used by the live stream).
    """
    if strict:
        # A filter stays in the plan when the column that it checks is pruned.
        records = records.filter(checked_timestamp(F.col("timestamp")))
    ts = lenient_timestamp(F.col("timestamp"))
    others = [c for c in records.columns if c not in ("timestamp", "price", "result_code")]
    return records.select(
        ts.alias("ts"),
        *[F.col(c) for c in others if c in ("service_class", "subscriber", "offer")],
        parse_price(F.col("price")).alias("price"),
        parse_result_code(F.col("result_code")).alias("result_code"),
        *[F.col(c) for c in others if c not in ("service_class", "subscriber", "offer")],
    )


def classify_events(records: DataFrame) -> DataFrame:
    """Add ``event_type`` from the exact message text."""
    return records.withColumn("event_type", classify_event(F.col("msg")))


def pseudonymize(records: DataFrame, key: str, column: str = "subscriber") -> DataFrame:
    """Replace ``column`` by its keyed HMAC-SHA256 in lower-case hex; '' stays ''.

    An empty key raises before any job runs.
    """
    return records.withColumn(column, hmac_sha256_hex(F.col(column), key))


def name_offers(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``offer_name``: the catalogue name, else the code; null for ''."""
    names = broadcast_checked(
        catalogue.select(F.col("offer").alias("_cat_offer"), F.col("offer_name").alias("_cat_name"))
    )
    joined = records.join(names, records["offer"] == names["_cat_offer"], "left")
    return joined.withColumn(
        "offer_name",
        F.when(F.col("offer") == "", F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("_cat_name"), F.col("offer"))
        ),
    ).drop("_cat_offer", "_cat_name")


def describe_errors(records: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Add ``error_description`` for failures: dictionary text, fallback or message."""
    codes = broadcast_checked(
        error_codes.select(
            F.col("result_code").cast("long").alias("_err_code"),
            F.col("description").alias("_err_text"),
        )
    )
    joined = records.join(codes, records["result_code"] == codes["_err_code"], "left")
    failed = F.col("event_type") == C.FAILURE
    described = F.coalesce(
        F.col("_err_text"),
        F.concat(F.lit(C.UNDOCUMENTED_CODE_PREFIX), F.col("result_code").cast("string"), F.lit(")")),
    )
    return joined.withColumn(
        "error_description",
        F.when(failed & F.col("result_code").isNotNull(), described)
        .when(failed, F.col("msg"))
        .otherwise(F.lit(None).cast("string")),
    ).drop("_err_code", "_err_text")


def enrich(
    records: DataFrame,
    catalogue: DataFrame,
    error_codes: DataFrame,
    key: str,
    strict: bool = True,
) -> DataFrame:
    """Raw field texts (one row per record) to clean, typed, enriched rows."""
    typed = parse_fields(records, strict=strict)
    typed = classify_events(typed)
    typed = pseudonymize(typed, key)
    typed = name_offers(typed, catalogue)
    typed = describe_errors(typed, error_codes)
    return typed.withColumn("date", day_of(F.col("ts")))


def clean_records(
    fields: DataFrame,
    catalogue: DataFrame,
    error_codes: DataFrame,
    key: str,
) -> DataFrame:
    """The clean fact table: deduplicated, typed, pseudonymised and enriched."""
    return enrich(drop_repeated_lines(fields), catalogue, error_codes, key).select(*CLEAN_COLUMNS)


def ingest_audit(fields: DataFrame, key: str, clean: DataFrame | None = None) -> DataFrame:
    """One row of ingestion counts and the pseudonymisation collision check.

    ``fields`` must carry ``source_file``. Removing copies never removes a
    subscriber text, so both distinct-subscriber counts come from one pass over
    the raw fields. Final rows are counted on ``clean`` when the written clean
    table is given, else by deduplicating the fields.
    """
    raw = fields.agg(
        F.countDistinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_raw_lines"),
        F.countDistinct("subscriber").alias("n_subscribers_raw"),
        F.countDistinct(hmac_sha256_hex(F.col("subscriber"), key)).alias("n_subscribers_hashed"),
    )
    kept = clean if clean is not None else drop_repeated_lines(fields)
    # A one-row aggregate joins the other as a scalar subquery.
    n_final = kept.select(F.count(F.lit(1))).scalar()
    return raw.select(
        "n_files",
        "n_raw_lines",
        (F.col("n_raw_lines") - n_final).alias("n_duplicates"),
        n_final.alias("n_final_rows"),
        "n_subscribers_raw",
        "n_subscribers_hashed",
        (F.col("n_subscribers_raw") == F.col("n_subscribers_hashed")).alias("hashing_ok"),
    )


def event_profile(clean: DataFrame, top: int = 10) -> DataFrame:
    """Rows per event type, and the ``top`` most frequent failure descriptions."""
    types = clean.groupBy(F.col("event_type").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    types = types.select(F.lit("event_type").alias("kind"), "value", "n", F.lit(None).cast("int").alias("rank"))
    errs = (
        clean.filter(F.col("error_description").isNotNull())
        .groupBy(F.col("error_description").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Top-k first (partial top-k per partition), then number the k survivors.
    order = [F.desc("n"), F.asc("value")]
    ranked = errs.orderBy(*order).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranked = ranked.select(F.lit("error_description").alias("kind"), "value", "n", "rank")
    return types.unionByName(ranked)
