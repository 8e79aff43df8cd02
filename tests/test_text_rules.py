"""The text parsers agree with plain-Python statements of their rules on
random strings."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.text import parse_double, parse_long
from tessera.operators.conform import is_positive_number

ALPHABET = "0123456789+-. eEinfatyINFATY_xd\n\r"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=1, max_size=40)

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *")
DEC_RE = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def py_long(t):
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def py_double_any_case(t):
    if DEC_RE.fullmatch(t):
        return float(t)
    s = t.strip(" ").lower()
    if s in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if s in ("-inf", "-infinity"):
        return -math.inf
    if s in ("nan", "+nan", "-nan"):
        return math.nan
    return None


def py_positive(t):
    s = t.strip(" ")
    if DEC_RE.fullmatch(t):
        return float(t) > 0
    return s in ("Infinity", "+Infinity")


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=20, deadline=None)
@given(texts)
def test_number_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_long("t").alias("l"), parse_double("t").alias("d"),
                     is_positive_number(df["t"]).alias("p")).collect()
    for r in rows:
        assert same(r.l, py_long(r.t)), r.t
        assert same(r.d, py_double_any_case(r.t)), r.t
        assert r.p == py_positive(r.t), r.t


def py_split(data: bytes):
    try:
        line = data.decode("utf-8")
    except UnicodeDecodeError:
        return (None, None, False, "not_utf8")
    parts = line.split(",")
    if len(parts) != 2:
        return (None, None, False, "field_count")
    return (parts[0], parts[1], True, "empty_key" if parts[0] == "" else None)


lines = st.lists(st.binary(max_size=8).map(lambda b: b.replace(b"\x00", b",")) |
                 st.text(alphabet="ab ,\r\né", max_size=8).map(str.encode), min_size=1, max_size=40)


@settings(max_examples=20, deadline=None)
@given(lines)
def test_line_split_matches_python(spark, items):
    from tessera.operators.reshape import split_lines

    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(items)], "message_id long, data binary")
    for r in split_lines(df).collect():
        assert (r.row_key, r.value, r.valid, r.reason) == py_split(bytes(r.data)), bytes(r.data)
