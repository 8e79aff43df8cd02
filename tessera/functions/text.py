"""Text and number parsing as native column expressions.

Spark's own casts are more lenient than the rules here (a cast to BIGINT
truncates ``1.5``; a cast to DOUBLE accepts ``1.5d`` and ``0x1p3``; both trim
any whitespace), so every parser first checks the exact text shape with a
regular expression and only then casts with ``try_cast``. Nothing here raises
on bad input: a value that does not parse is NULL, and callers decide whether
that is an error, a flag or a quarantine reason. All expressions stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits, with or without surrounding
# ASCII spaces.
INTEGER_SPACED = r"^ *[+-]?[0-9]+ *\z"
INTEGER_BARE = r"^[+-]?[0-9]+\z"

# Decimal text: optional sign, digits with at most one point (at least one
# digit) and an optional exponent, with or without surrounding ASCII spaces.
DECIMAL_SPACED = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Spellings of infinity and not-a-number accepted in any letter case.
POS_INF_ANY_CASE = r"(?i)^ *\+?inf(inity)? *\z"
NEG_INF_ANY_CASE = r"(?i)^ *-inf(inity)? *\z"
NAN_ANY_CASE = r"(?i)^ *[+-]?nan *\z"

# Java-style spellings with exact case: Infinity, -Infinity, NaN.
POS_INF_EXACT = r"^ *\+?Infinity *\z"
NEG_INF_EXACT = r"^ *-Infinity *\z"
NAN_EXACT = r"^ *[+-]?NaN *\z"

# Timestamp text of exactly the shape yyyy-MM-dd HH:mm:ss.
TIMESTAMP_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# ISO-8601 timestamp text with a UTC offset.
TIMESTAMP_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b) -> Column:
    """Decode bytes as UTF-8 text; NULL when they are not valid UTF-8."""
    b = as_col(b)
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def parse_long(s, spaces: bool = True) -> Column:
    """Read text as a signed 64-bit integer: optional sign, ASCII digits, and
    (when ``spaces``) optional surrounding spaces. NULL when it does not fit."""
    s = as_col(s)
    shape = INTEGER_SPACED if spaces else INTEGER_BARE
    return F.when(s.rlike(shape), s.try_cast("bigint"))


def parse_double(s, specials: str = "any_case") -> Column:
    """Read decimal text as a double.

    ``specials`` picks the accepted words for infinity and NaN:
    ``"any_case"`` (inf, infinity, nan in any case, optional sign),
    ``"exact"`` (Infinity, -Infinity, NaN), ``"infinity_only"`` (signed
    Infinity, no NaN) or ``"none"``.
    """
    s = as_col(s)
    inf, ninf, nan = F.lit(float("inf")), F.lit(float("-inf")), F.lit(float("nan"))
    out = F.when(s.rlike(DECIMAL_SPACED), s.try_cast("double"))
    if specials == "any_case":
        out = (out.when(s.rlike(POS_INF_ANY_CASE), inf)
                  .when(s.rlike(NEG_INF_ANY_CASE), ninf)
                  .when(s.rlike(NAN_ANY_CASE), nan))
    elif specials == "exact":
        out = (out.when(s.rlike(POS_INF_EXACT), inf)
                  .when(s.rlike(NEG_INF_EXACT), ninf)
                  .when(s.rlike(NAN_EXACT), nan))
    elif specials == "infinity_only":
        out = out.when(s.rlike(POS_INF_EXACT), inf).when(s.rlike(NEG_INF_EXACT), ninf)
    elif specials != "none":
        raise ValueError(f"unknown specials option {specials!r}")
    return out


def parse_timestamp_utc(s) -> Column:
    """Read exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC instant, whatever the
    session time zone; NULL for any other shape or an impossible date."""
    s = as_col(s)
    return F.when(
        s.rlike(TIMESTAMP_SECONDS),
        F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def parse_timestamp_offset(s) -> Column:
    """Read ISO-8601 text with a UTC offset, as ``timestamp_text`` writes it;
    NULL for any other shape or an impossible date."""
    s = as_col(s)
    return F.when(s.rlike(TIMESTAMP_OFFSET), s.try_cast("timestamp"))


def long_text(c) -> Column:
    """A BIGINT as plain decimal text."""
    return as_col(c).cast("string")


def double_text(c) -> Column:
    """A DOUBLE as text that reads back to the same value (shortest
    round-trip form; NaN, Infinity and -Infinity spelled so)."""
    return as_col(c).cast("string")


def timestamp_text(c) -> Column:
    """A TIMESTAMP as ISO-8601 text with microseconds and a UTC offset, so it
    names one instant whatever the session time zone is."""
    return F.date_format(as_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def to_text(c, data_type) -> Column:
    """Any supported column as text, by its Spark type name."""
    name = data_type.typeName()
    if name in ("double", "float"):
        return double_text(c)
    if name == "timestamp" or name == "timestamp_ntz":
        return timestamp_text(c)
    if name == "binary":
        return utf8_text(c)
    return as_col(c).cast("string")


def names_where(flags: list[tuple[str, Column]]) -> Column:
    """An array of the names whose flag is true, in the given order."""
    if not flags:
        return F.array().cast("array<string>")
    items = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.filter(items, lambda x: x.isNotNull())


def python_text(c, data_type) -> Column:
    """A column as the text Python's ``str()`` gives its value (``True``,
    ``10000000.0``, ``1e+16``, ``nan``, ``inf``), for byte-exact agreement
    with Python writers. Floating and boolean columns go through an Arrow
    batch function; other types use ``to_text``."""
    name = data_type.typeName()
    if name == "boolean":
        return F.when(as_col(c), F.lit("True")).when(~as_col(c), F.lit("False"))
    if name not in ("double", "float"):
        return to_text(c, data_type)
    return _python_float_text(as_col(c))


def _render_float(v):
    return None if v is None else str(float(v))


def _python_float_text(c: Column) -> Column:
    # Values cross to Python in Arrow batches; NaN renders as "nan".
    return F.udf(_render_float, "string", useArrow=True)(c)
