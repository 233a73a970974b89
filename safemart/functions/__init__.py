"""Column expressions shared by every operator (all built from Spark's own functions)."""

from safemart.functions.text import (
    as_text,
    is_blank,
    is_valid_date,
    is_valid_number,
    is_valid_ssn,
    parse_date,
    parse_decimal,
    row_digest,
    to_whole_second,
)
from safemart.functions.privacy import mask_email, mask_name, mask_phone, tokenize

__all__ = [
    "as_text",
    "is_blank",
    "is_valid_date",
    "is_valid_number",
    "is_valid_ssn",
    "parse_date",
    "parse_decimal",
    "row_digest",
    "to_whole_second",
    "mask_email",
    "mask_name",
    "mask_phone",
    "tokenize",
]
