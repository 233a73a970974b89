"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from safemart.functions import is_valid_number, mask_email, mask_name, mask_phone, parse_decimal, tokenize

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("aÉø 1@.\t-x\u3000\u2003\xa0\x1c") + ["\n"]), max_size=12),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,3}(\.[0-9]{0,3})?([eE][+-]?[0-9])?[ ]?\Z"),
)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Unicode White_Space: the separators of words in masked names.
UNICODE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                 + "\u2028\u2029\u202f\u205f\u3000")
# ASCII white space: what counts as blank in an id.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def py_mask_name(v):
    if v is None:
        return ""
    words = [w for w in re.split("[" + re.escape(UNICODE_SPACE) + "]+", v) if w]
    if not words:
        return ""
    if len(words) == 1:
        return words[0][0] + "***"
    return words[0][0] + "*** " + words[-1][0] + "***"


def py_mask_email(v):
    return "m***@" + v.rsplit("@", 1)[1] if v is not None and "@" in v else ""


def py_mask_phone(v):
    if v is None:
        return ""
    d = "".join(ch for ch in v if "0" <= ch <= "9")
    return "***-***-" + d[-4:] if len(d) >= 4 else "***"


NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def py_number(v):
    if v is None:
        return None
    m = NUMBER.fullmatch(v.strip(ASCII_SPACE))
    if not m:
        return None
    try:
        return Decimal(m.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def py_token(v, salt="s"):
    if v is None or all(ch in ASCII_SPACE for ch in v):
        return None
    return "tok_" + hashlib.sha256((v + "|" + salt).encode()).hexdigest()[:12]


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=15))
def test_masks_match_plain_rules(spark, values):
    assert run(spark, values, mask_name) == [py_mask_name(v) for v in values]
    assert run(spark, values, mask_email) == [py_mask_email(v) for v in values]
    assert run(spark, values, mask_phone) == [py_mask_phone(v) for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=15))
def test_numbers_match_plain_rules(spark, values):
    assert run(spark, values, lambda c: parse_decimal(c, 18, 2)) == [py_number(v) for v in values]
    assert run(spark, values, is_valid_number) == [
        v is not None and NUMBER.fullmatch(v.strip(ASCII_SPACE)) is not None for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("M01 \t")), max_size=6)), min_size=1,
                max_size=15))
def test_tokens_match_plain_rules(spark, values):
    assert run(spark, values, lambda c: tokenize(c, "s")) == [py_token(v) for v in values]
