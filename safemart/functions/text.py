"""Validation and parsing of text cells as they arrive in source extracts.

Source columns are text. A blank is ``""`` (or null, which readers turn into ``""``),
and every other value, including ``None`` and ``n/a``, is text to be checked.
All checks are JVM-side expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two ASCII digits; the calendar check is done by try_to_date.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"

# A decimal in plain or exponent notation, with optional white space around it.
# NaN, Infinity, currency signs and thousands separators do not match.
NUMBER_SHAPE = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# Three, two and four ASCII digits joined by hyphens, nothing before or after.
SSN_SHAPE = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"

# White space of any script, such as a no-break space.
BLANK_SHAPE = r"(?U)^\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """The cell as text, null read as ``""``."""
    return F.coalesce(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null, ``""`` or white space only."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_SHAPE)


def is_valid_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real day; never null."""
    c = _col(c)
    ok = c.rlike(DATE_SHAPE) & F.try_to_date(c, fmt).isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """The parsed date, or null when the text is not a valid date."""
    c = _col(c)
    return F.when(is_valid_date(c, fmt), F.try_to_date(c, fmt))


def is_valid_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain or exponent decimal; never null."""
    return F.coalesce(_col(c).rlike(NUMBER_SHAPE), F.lit(False))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The number rounded half up to ``scale`` places, or null when invalid or too large."""
    c = _col(c)
    digits = F.regexp_extract(c, NUMBER_SHAPE, 1)
    return F.when(is_valid_number(c), digits.try_cast(f"decimal({precision},{scale})"))


def is_valid_ssn(c: Column | str) -> Column:
    """Shape-only SSN test on the whole, untrimmed text; null and blank are invalid."""
    return F.coalesce(_col(c).rlike(SSN_SHAPE), F.lit(False))


def row_digest(columns: list[str]) -> Column:
    """A 128-bit digest of the columns: two 64-bit xxHash values, the second seeded apart.

    Spark hashes the columns one after another (not their concatenation), so column
    boundaries count. Equal digests mean equal rows up to a hash collision (about
    1e-15 for a trillion distinct rows). Duplicate checks shuffle this 16-byte digest
    instead of whole rows. Null reads as ``""``.
    """
    cols = [as_text(c) for c in columns]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("\u0001"), *cols).alias("h2"))


def to_whole_second(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ cut to whole seconds, by interval arithmetic (no time-zone conversion)."""
    c = _col(c)
    secs = F.date_part(F.lit("SECOND"), c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs - F.floor(secs))
