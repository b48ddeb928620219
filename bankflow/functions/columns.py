"""Column-level functions of the landing layer.

Each function takes and returns a ``Column`` and uses only built-in Spark expressions, so
Catalyst can fold constants, push filters and keep whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode classes as white space (the characters for which Python's
# str.isspace() is true), derived from that rule rather than listed by hand.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# ISO-8601 text accepted as an instant: date, 'T', time, optional fraction of up to six
# digits, then 'Z', a numeric offset or nothing (read as UTC).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def card_last4(card_number: Column | str) -> Column:
    """Last four characters of the card number as stored; NULL for NULL or empty text.

    A value shorter than four characters is returned whole, and spaces count as characters.
    """
    c = _col(card_number)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(F.right(c, F.lit(4)))


def normalize_name(name: Column | str) -> Column:
    """Strip Unicode white space from both ends, then upper-case. NULL stays NULL."""
    return F.upper(F.btrim(_col(name), F.lit(WHITESPACE)))


def clean_code(code: Column | str) -> Column:
    """A code trimmed of white space at both ends and upper-cased (``' us'`` becomes ``US``)."""
    return normalize_name(code)


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text with ``Z``, ``+HH:MM``/``-HH:MM`` or no offset (UTC) to an instant.

    Anything else, including ``MM/DD/YYYY HH:MM`` forms and impossible dates, gives NULL.
    The result does not depend on the session time zone.
    """
    t = _col(text)
    with_offset = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), with_offset.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant; the session must be in UTC (see ``session.use_utc``)."""
    return F.to_date(_col(ts))


def batch_label(ts: Column | str) -> Column:
    """``batch-`` followed by the UTC time as ``yyyyMMddHHmmss`` (seconds truncated)."""
    return F.concat(F.lit("batch-"), F.date_format(_col(ts), "yyyyMMddHHmmss"))


def iso_text(ts: Column | str) -> Column:
    """UTC ISO-8601 text with exactly six fraction digits and a ``+00:00`` offset."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def mask_card(card_number: Column | str) -> Column:
    """Every character but the last four becomes ``*``; four or fewer are all masked.

    NULL or empty card numbers give NULL, so the full number never appears.
    """
    c = _col(card_number)
    n = F.length(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(n <= 4, F.repeat(F.lit("*"), n))
        .otherwise(F.concat(F.repeat(F.lit("*"), n - 4), F.right(c, F.lit(4))))
    )


def card_key(card_number: Column | str) -> Column:
    """Card number with spaces removed; NULL when that leaves nothing."""
    stripped = F.regexp_replace(_col(card_number), " ", "")
    return F.when(stripped != "", stripped)


def money(amount: Column | str) -> Column:
    """Exact money: decimal(18,2) rounded half up; NaN and infinities become NULL.

    An amount too large for the type fails the query instead of going missing from totals.
    """
    a = _col(amount)
    finite = a.isNotNull() & ~F.isnan(a) & (F.abs(a) < F.lit(float("inf")))
    return F.when(finite, F.round(a.cast("decimal(38,10)"), 2).cast("decimal(18,2)"))
