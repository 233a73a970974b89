"""Pseudonymisation and masking expressions.

Tokens are salted SHA-256 prefixes: pseudonyms, not anonymisation. Twelve hex digits
(48 bits) collide with probability about 0.2% at one million ids and 50% at twenty
million; pass ``length=32`` or more for large rosters and run ``token_collisions``.
A literal salt is visible in query plans, so set ``spark.sql.redaction.string.regex``
to cover it in shared environments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safemart.functions.text import is_blank

TOKEN_PREFIX = "tok_"
SALT_SEPARATOR = "|"
EMAIL_MASK_PREFIX = "m***@"
PHONE_MASK_PREFIX = "***-***-"
SHORT_PHONE_MASK = "***"
INITIAL_SUFFIX = "***"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str, salt: str, length: int = 12) -> Column:
    """``tok_`` plus the first ``length`` hex digits of SHA-256(value + '|' + salt).

    The value is hashed untrimmed, so ``' M1'`` and ``'M1'`` differ. Null, empty or
    white-space-only values give a null token.
    """
    if not salt:
        raise ValueError("tokenize needs a non-empty salt")
    if not 1 <= length <= 64:
        raise ValueError("token length must be between 1 and 64 hex digits")
    c = _col(c)
    digest = F.sha2(F.concat(c, F.lit(SALT_SEPARATOR), F.lit(salt)), 256)
    return F.when(~is_blank(c), F.concat(F.lit(TOKEN_PREFIX), F.substring(digest, 1, length)))


def mask_name(c: Column | str) -> Column:
    """Initials of the first and last word: ``Ann Marie Lee`` gives ``A*** L***``.

    Words are runs of non-white-space (Unicode white space, tabs included). One word
    gives ``A***``; no words, or null, gives ``""``.
    """
    c = _col(c)
    words = F.regexp_extract_all(c, F.lit(r"(?U)\S+"), 0)
    first = F.left(F.element_at(words, 1), F.lit(1))
    last = F.left(F.element_at(words, -1), F.lit(1))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(F.size(words) == 0, F.lit(""))
        .when(F.size(words) == 1, F.concat(first, F.lit(INITIAL_SUFFIX)))
        .otherwise(F.concat(first, F.lit(INITIAL_SUFFIX + " "), last, F.lit(INITIAL_SUFFIX)))
    )


def mask_email(c: Column | str) -> Column:
    """``m***@`` plus everything after the last ``@``; no ``@`` or null gives ``""``."""
    c = _col(c)
    return F.when(c.contains("@"), F.concat(F.lit(EMAIL_MASK_PREFIX), F.substring_index(c, "@", -1))).otherwise(
        F.lit("")
    )


def mask_phone(c: Column | str) -> Column:
    """``***-***-`` plus the last four ASCII digits; fewer digits give ``***``; null gives ``""``."""
    c = _col(c)
    digits = F.regexp_replace(c, "[^0-9]", "")
    return (
        F.when(c.isNull(), F.lit(""))
        .when(F.length(digits) >= 4, F.concat(F.lit(PHONE_MASK_PREFIX), F.right(digits, F.lit(4))))
        .otherwise(F.lit(SHORT_PHONE_MASK))
    )
