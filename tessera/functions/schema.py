"""Declared table schemas in three notations, all read into one StructType.

- text: ``"field1:STRING, field2:INTEGER, field3:FLOAT"``
- JSON: a list of ``{"name", "type", "mode"}`` objects, or an object with
  such a list under ``"fields"``
- a field list: ``[("field1", "STRING"), ...]`` or a ``StructType``

Warehouse type names map to 64-bit Spark types: INTEGER/INT64 -> BIGINT and
FLOAT/FLOAT64 -> DOUBLE, since the warehouse's integers and floats are 64-bit
while Spark's INTEGER and FLOAT are 32-bit. Mode ``REQUIRED`` marks a column
that may not be NULL (see ``required_of``).
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Type names accepted in schema declarations and their Spark types.
TYPE_NAMES = {
    "STRING": T.StringType(),
    "BYTES": T.BinaryType(),
    "BINARY": T.BinaryType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "BIGINT": T.LongType(),
    "LONG": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}


def _field(name: str, type_name: str, mode: str | None = None) -> T.StructField:
    key = type_name.strip().upper()
    if key not in TYPE_NAMES:
        raise ValueError(f"unknown column type {type_name!r} for {name!r}")
    required = (mode or "").strip().upper() == "REQUIRED"
    return T.StructField(name.strip(), TYPE_NAMES[key], nullable=not required)


def parse_schema(declared) -> T.StructType:
    """Read a schema given in any supported notation."""
    if isinstance(declared, T.StructType):
        return declared
    if isinstance(declared, str):
        text = declared.strip()
        if text.startswith("[") or text.startswith("{"):
            return parse_schema(json.loads(text))
        fields = []
        for part in text.split(","):
            if not part.strip():
                continue
            name, _, type_name = part.partition(":")
            if not type_name:
                raise ValueError(f"expected name:TYPE, got {part.strip()!r}")
            fields.append(_field(name, type_name))
        return T.StructType(fields)
    if isinstance(declared, dict):
        return parse_schema(declared["fields"])
    fields = []
    for item in declared:
        if isinstance(item, dict):
            fields.append(_field(item["name"], item["type"], item.get("mode")))
        elif isinstance(item, T.StructField):
            fields.append(item)
        else:
            fields.append(_field(*item))
    return T.StructType(fields)


def required_of(schema: T.StructType) -> list[str]:
    """Names of the columns declared REQUIRED (not nullable)."""
    return [f.name for f in schema.fields if not f.nullable]
