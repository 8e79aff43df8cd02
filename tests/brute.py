"""Plain-Python statements of the message rules, for checking the Spark jobs
on whole input tables row by row."""

from __future__ import annotations

import json
import re

INT_TEXT = re.compile(r"^ *[+-]?[0-9]+ *")
DEC_TEXT = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def _reject_constant(name):
    raise ValueError(name)


def classify_reading(data: bytes):
    """(reason, field1, field2, field3) of one reading payload."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return ("not_utf8", None, None, None)
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return ("not_object", None, None, None)
    if not isinstance(doc, dict):
        return ("not_object", None, None, None)
    if any(k not in doc for k in ("field1", "field2", "field3")):
        return ("missing_field", None, None, None)
    f1, f2, f3 = doc["field1"], doc["field2"], doc["field3"]
    ok = True
    if f1 is not None and not isinstance(f1, str):
        ok = False
    if f2 is not None:
        if isinstance(f2, bool):
            ok = False
        elif isinstance(f2, int):
            ok = ok and -(2 ** 63) <= f2 < 2 ** 63
        elif isinstance(f2, str) and INT_TEXT.fullmatch(f2) and -(2 ** 63) <= int(f2) < 2 ** 63:
            f2 = int(f2)
        else:
            ok = False
    if f3 is not None:
        if isinstance(f3, bool):
            ok = False
        elif isinstance(f3, (int, float)):
            f3 = float(f3)
        elif isinstance(f3, str) and DEC_TEXT.fullmatch(f3):
            f3 = float(f3)
        else:
            ok = False
    if not ok:
        return ("bad_value", None, None, None)
    return (None, f1, f2, f3)
