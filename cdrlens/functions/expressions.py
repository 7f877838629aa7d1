"""Built-in Spark column expressions for parsing, hashing and rounding.

Everything here compiles to JVM expressions, so it stays inside whole-stage
code generation and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdrlens import config as C

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SLOT_SECONDS = 1800


def rround(col: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, as NumPy does on doubles."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``; '' gives null, any other bad text fails the query.

    ``to_timestamp`` raises on malformed input under ANSI mode, which is the
    wanted behaviour for batch ingestion: a corrupt timestamp must stop the job
    rather than silently drop rows.
    """
    parsed = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    return (
        F.when(text == "", F.lit(None).cast("timestamp"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit("unparseable record timestamp: '"), text, F.lit("'")))
            .cast("timestamp")
        )
    )


def checked_timestamp(text: Column) -> Column:
    """True for '' and for text that parses as a timestamp; any other text fails the query."""
    return F.when(text.isNull() | (text == "") | lenient_timestamp(text).isNotNull(), F.lit(True)).otherwise(
        strict_timestamp(text).isNotNull()
    )


def lenient_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``; anything that does not parse gives null."""
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))


def _finite(x: Column) -> Column:
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def _decimal_number(text: Column) -> Column:
    """Decimal text to double; type suffixes and hexadecimal forms, which a cast takes, are junk here."""
    number = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text)
    return _finite(number.try_cast("double"))


def parse_price(text: Column) -> Column:
    """Decimal text to double; junk, '', NaN and infinities give null."""
    return _decimal_number(text)


def parse_result_code(text: Column) -> Column:
    """Numeric text (outer blanks ignored) to a long when integral, else null.

    '007' -> 7, '1.0' -> 1, ' 5' -> 5, 'E12' -> null, '1.5' -> null.
    """
    code = F.trim(text)
    num = _decimal_number(code)
    whole = F.when(code.rlike(r"^[+-]?\d+$"), code.try_cast("long"))
    return F.coalesce(whole, F.when(num == F.floor(num), num.try_cast("long")))


def classify_event(msg: Column) -> Column:
    """Event type from the exact message text; the result code plays no part."""
    return (
        F.when(msg == C.MSG_CONSULTATION, F.lit(C.CONSULTATION))
        .when(msg == C.MSG_SUCCESS, F.lit(C.SUCCESS))
        .when(msg.isNotNull() & (msg != ""), F.lit(C.FAILURE))
        .otherwise(F.lit(C.UNKNOWN))
    )


def _hmac_pads(key: str) -> tuple[bytes, bytes]:
    if not key:
        raise ValueError("the pseudonymisation key must be a non-empty text")
    raw = key.encode("utf-8")
    if len(raw) > 64:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(64, b"\x00")
    return bytes(b ^ 0x36 for b in raw), bytes(b ^ 0x5C for b in raw)


def hmac_sha256_hex(text: Column, key: str) -> Column:
    """Keyed HMAC-SHA256 (RFC 2104) of the UTF-8 text as 64 lower-case hex digits.

    Built from ``sha2`` and ``unhex`` so it runs per row on the executors with
    no Python in the loop. Null and '' pass through unchanged.
    """
    ipad, opad = _hmac_pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(text, "UTF-8")), 256))
    outer = F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)
    return F.when(text.isNull() | (text == ""), text).otherwise(outer)


def floor_slot(ts: Column) -> Column:
    """Start of the 30-minute slot holding ``ts``.

    Works on epoch seconds, so the result does not depend on the session time
    zone; timestamps hold naive wall-clock time stored as UTC.
    """
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SLOT_SECONDS)))


def floor_hour(ts: Column) -> Column:
    """Start of the clock hour holding ``ts``, independent of the session zone."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def day_of(ts: Column) -> Column:
    """Calendar date of the wall-clock timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of the wall-clock timestamp."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 (1970-01-01 was a Thursday, weekday 3)."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def is_weekend(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (weekday_monday0(ts) >= 5).cast("int")
