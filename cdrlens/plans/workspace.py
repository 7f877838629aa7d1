"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import logging
import secrets
import uuid
from functools import cache

from pyspark.sql import SparkSession

from cdrlens.storage import path_exists, shared_dir

# Key used on a local master when the session sets none. It is public and only makes
# demonstrations and tests reproducible.
DEMO_KEY = "cdrlens-demonstration-key"
KEY_SETTING = "cdrlens.pseudonym.key"
OUTPUT_SETTING = "cdrlens.output.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Record timestamps are naive wall-clock times stored as UTC, so the session
    must read them in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@cache
def _application_key(application: str) -> str:
    """A random key that lasts as long as the application and is written nowhere by itself."""
    logging.getLogger("cdrlens").warning("%s is not set; pseudonyms of this application match no others", KEY_SETTING)
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession, lasting: bool = False) -> str:
    """The session's key for pseudonyms.

    Without one, a local master uses the demonstration key. A cluster never does: it gets a
    random key for the application, or an error if ``lasting`` pseudonyms are needed, that is,
    ones which must match those of an earlier application.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key is not None:
        return key
    if spark.sparkContext.master.startswith("local"):
        return DEMO_KEY
    if lasting:
        raise RuntimeError(f"set {KEY_SETTING} to the secret key of the existing table")
    return _application_key(spark.sparkContext.applicationId)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``cdrlens.output.dir``, else under the shared folder."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root.rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/cdrlens-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


__all__ = [
    "DEMO_KEY",
    "prepare_session",
    "pseudonym_key",
    "shared_dir",
    "output_root",
    "new_run_dir",
    "table_path",
    "path_exists",
]
