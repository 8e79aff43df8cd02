"""Validate and project JSON messages to declared typed fields.

The declared fields are read into Spark's VARIANT type, which
keeps each JSON value's kind: integers that fit in 64 bits are BIGINT,
numbers with a fraction are DECIMAL or DOUBLE, strings are STRING and an
explicit ``null`` is VOID. That tells a JSON integer from ``"12"`` or ``1.0``
without a Python parser, and it stays in the JVM.

Field rules (``FieldRule``): ``string`` (a JSON string), ``integer`` (a JSON
integer within 64 bits, or a string holding one with optional sign and
surrounding spaces), ``number`` (any JSON number, or a string holding a
decimal number with optional sign, point, exponent and surrounding spaces),
``boolean`` (a JSON boolean) and ``timestamp`` (a string holding an ISO-8601
time with a UTC offset).
An explicit null passes every rule and gives NULL.

Each message gets ``reason``, the first failing check, or NULL when valid:
``not_utf8``, ``not_object`` (not one JSON object: empty data, arrays,
scalars, ``null``, broken or trailing text), ``missing_field`` or
``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import DECIMAL_SPACED, INTEGER_SPACED, parse_timestamp_offset, utf8_text
from tessera.operators.report import require

# The three declared fields of a reading and their rules.
READING_FIELDS = {"field1": "string", "field2": "integer", "field3": "number"}

#: The rule for each Spark type that a declared schema may have.
RULE_OF_TYPE = {"string": "string", "long": "integer", "double": "number", "boolean": "boolean",
                "timestamp": "timestamp"}

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

_OBJECT_START = r"^\s*\{"

# Spark's JSON reader is lenient unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _field_value_and_ok(kind: Column, text: Column, v: Column, rule: str) -> tuple[Column, Column]:
    """Typed value and validity of one field from its JSON kind, its text
    and its variant value."""
    is_null = kind == F.lit("VOID")
    if rule == "string":
        return F.when(kind == F.lit("STRING"), text), is_null | (kind == F.lit("STRING"))
    if rule == "integer":
        from_value = F.when(kind.isin(_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
        from_text = F.when((kind == F.lit("STRING")) & text.rlike(INTEGER_SPACED), text.try_cast("bigint"))
    elif rule == "number":
        numeric = kind.isin(_INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        from_value = F.when(numeric, F.try_variant_get(v, "$", "double"))
        from_text = F.when((kind == F.lit("STRING")) & text.rlike(DECIMAL_SPACED), text.try_cast("double"))
    elif rule == "boolean":
        from_value = F.when(kind == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
        from_text = F.lit(None)
    elif rule == "timestamp":
        from_value = F.lit(None)
        from_text = F.when(kind == F.lit("STRING"), parse_timestamp_offset(text))
    else:
        raise ValueError(f"unknown field rule {rule!r}")
    value = F.coalesce(from_value, from_text)
    return value, is_null | value.isNotNull()


def rules_of(schema: T.StructType) -> dict[str, str]:
    """The field rules of a declared schema."""
    unknown = [f.name for f in schema.fields if f.dataType.typeName() not in RULE_OF_TYPE]
    if unknown:
        raise ValueError(f"fields {unknown} have types other than {sorted(RULE_OF_TYPE)}")
    return {f.name: RULE_OF_TYPE[f.dataType.typeName()] for f in schema.fields}


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``: a one-element
    ``transform``. Unlike a projected alias, the binding survives predicate
    pushdown, which would otherwise copy the expression into every place
    that refers to it."""
    return F.transform(F.array(value), body).getItem(0)


def parse_messages(df: DataFrame, fields: dict[str, str] = READING_FIELDS,
                   data: str = "data", on_error: str = "flag") -> DataFrame:
    """Add one typed column per declared field plus ``reason`` (NULL for a
    valid message). Extra keys in a payload are ignored. With
    ``on_error="fail"`` the job fails on the first rejected message instead.

    The payload is decoded and parsed once per row: the text, the document
    and each field's variant, kind and text are bound with ``let``, so even
    a filter on ``reason`` pushed down to the scan parses each payload once.
    """
    names = list(fields)

    def with_kinds(text, doc, vs):
        def body(kt):
            values, oks = [], []
            for i, n in enumerate(names):
                value, ok = _field_value_and_ok(kt[f"k{i}"], kt[f"t{i}"], vs[f"v{i}"], fields[n])
                values.append(value.alias(n))
                oks.append(ok)
            all_present = F.lit(True)
            all_ok = F.lit(True)
            for i, ok in enumerate(oks):
                all_present = all_present & vs[f"v{i}"].isNotNull()
                all_ok = all_ok & ok
            reason = (F.when(text.isNull(), F.lit("not_utf8"))
                      .when(doc.isNull(), F.lit("not_object"))
                      .when(~all_present, F.lit("missing_field"))
                      .when(~all_ok, F.lit("bad_value")))
            return F.struct(*values, reason.alias("reason"))

        kinds = F.struct(*[c for i, _ in enumerate(names) for c in (
            F.schema_of_variant(vs[f"v{i}"]).alias(f"k{i}"),
            F.try_variant_get(vs[f"v{i}"], "$", "string").alias(f"t{i}"))])
        return let(kinds, body)

    def with_doc(text):
        # Followed by its own digest in an array, the text is one JSON value when
        # it is the first of two elements; no text can hold its own digest.
        is_object = let(F.sha2(text, 256), lambda mark: let(
            F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT),
            lambda items: F.when(text.rlike(_OBJECT_START) & (F.size(items) == 2) & (items[1] == mark), F.lit(True))))
        found = F.from_json(text, T.StructType([T.StructField(n, T.VariantType()) for n in names]), _STRICT)
        return let(is_object, lambda doc: let(
            F.when(doc, found), lambda row: let(
                F.struct(*[row[n].alias(f"v{i}") for i, n in enumerate(names)]),
                lambda vs: with_kinds(text, doc, vs))))

    parsed = let(utf8_text(data), with_doc)
    out = df.select("*", parsed.alias("_parsed")).select(
        *df.columns, *[F.col("_parsed")[n].alias(n) for n in names], F.col("_parsed.reason").alias("reason"))
    if on_error == "fail":
        return require(out, F.col("reason").isNull(),
                       F.concat(F.lit("rejected message: "), F.col("reason"))).drop("reason")
    if on_error != "flag":
        raise ValueError(f"unknown on_error {on_error!r}")
    return out


def valid_messages(df: DataFrame, fields: dict[str, str] = READING_FIELDS) -> DataFrame:
    parsed = parse_messages(df, fields)
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected_messages(df: DataFrame, fields: dict[str, str] = READING_FIELDS) -> DataFrame:
    parsed = parse_messages(df, fields)
    return parsed.filter(F.col("reason").isNotNull())
