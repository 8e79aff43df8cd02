"""Hooks for user logic: per-row functions, per-row expansions with a
reusable resource, and named chains of table transforms.

The core operators never go through these; they exist for logic that has no
native expression. Rows travel to Python in Arrow record batches, never one
at a time over the wire.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def _as_schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def _arrow_schema(schema: T.StructType):
    return to_arrow_schema(schema)


def _batch(rows: list, names: list[str], arrow_schema):
    if rows and not isinstance(rows[0], dict):
        rows = [dict(zip(names, r)) for r in rows]
    return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


def map_rows(df: DataFrame, fn: Callable[[dict], tuple | dict], schema) -> DataFrame:
    """Apply ``fn`` to every row: one output row per input row.

    ``fn`` gets the row as a dict (NULL as ``None``, NaN unchanged) and
    returns a tuple or dict matching ``schema``. Runs with ``mapInArrow``
    over Arrow batches, which keeps NULL and NaN apart in both directions;
    the result does not depend on partitioning.
    """
    out_schema = _as_schema(schema)
    names = out_schema.fieldNames()
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterable) -> Iterator:
        for batch in batches:
            yield _batch([fn(r) for r in batch.to_pylist()], names, arrow_schema)

    return df.mapInArrow(run, out_schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict, object], Iterable], schema,
                  setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``fn(row, resource)`` to every row; it yields zero or more rows.

    ``setup`` builds the resource (a client, a model, a compiled pattern)
    once per task and every row of that task reuses it.
    """
    out_schema = _as_schema(schema)
    names = out_schema.fieldNames()
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterable) -> Iterator:
        resource = setup() if setup is not None else None
        for batch in batches:
            rows = [out for r in batch.to_pylist() for out in fn(r, resource)]
            yield _batch(rows, names, arrow_schema)

    return df.mapInArrow(run, out_schema)


class Chain:
    """Reusable table transforms under names, applied in order.

    ``Chain(("valid_keys", f), ("gold", g))(df)`` equals ``g(f(df))``;
    chains compose with ``+`` and can be used with ``DataFrame.transform``.
    """

    def __init__(self, *steps: tuple[str, Callable[[DataFrame], DataFrame]]):
        names = [n for n, _ in steps]
        if len(set(names)) != len(names):
            raise ValueError(f"step names repeat: {names}")
        self.steps = list(steps)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.steps]

    def __add__(self, other: "Chain") -> "Chain":
        return Chain(*(self.steps + other.steps))

    def __call__(self, df: DataFrame) -> DataFrame:
        for _, step in self.steps:
            df = df.transform(step)
        return df


def compose(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply table transforms one after another."""
    for step in steps:
        df = df.transform(step)
    return df


def keep_columns(*cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.select(*cols)


def keep_rows(cond: Callable[[], object]) -> Callable[[DataFrame], DataFrame]:
    """A step keeping rows where ``cond()`` is true (NULL drops the row);
    ``cond`` builds the condition when the step runs."""
    return lambda df: df.filter(F.coalesce(cond(), F.lit(False)))
