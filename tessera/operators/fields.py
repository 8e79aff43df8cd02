"""Which fields the JSON messages of a topic carry, and with which types."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Object(list):
    """The members of a JSON object, repeated names included."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers stay text, so their form tells the type and none is too large.
_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=lambda text: 0, parse_float=lambda text: 0.0,
                            parse_constant=_refuse)
_TYPES = {_Object: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer",
          float: "number"}


def fields_of(data: bytes) -> set[tuple[tuple[str, ...], str]]:
    """Path and type of every field of a message, objects within objects included;
    none if the message is not UTF-8 text of exactly one JSON object."""
    try:
        document = _DECODER.decode(data.decode())
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [((), document)] if isinstance(document, _Object) else []
    while left:
        path, members = left.pop()
        for name, value in members:
            # A name may hold half a surrogate pair, which no text can.
            own = (*path, name.encode("utf-8", "replace").decode())
            found.add((own, _TYPES[type(value)]))
            if isinstance(value, _Object):
                left.append((own, value))
    return found


def field_profile(messages: DataFrame) -> DataFrame:
    """One row per field ``path`` and JSON ``type`` found in the distinct messages
    (``message_id``, ``publish_time``, ``data``): how many messages have it, and when
    the first and the last of them were published. Arrays are not entered. Objects
    nested about a thousand deep are more than the parser reads and count as broken."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(list(path), kind, i) for i, data in enumerate(batch.column("data").to_pylist()) if data is not None
                     for path, kind in fields_of(data)]
            paths, kinds, places = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(paths, pa.list_(pa.string())), pa.array(kinds, pa.string()),
                                   batch.column("publish_time").take(pa.array(places, pa.int64()))],
                                  names=["path", "type", "publish_time"])

    distinct = messages.dropDuplicates(["message_id"]).select("publish_time", "data")
    return distinct.mapInArrow(run, "path array<string>, type string, publish_time timestamp").groupBy("path", "type").agg(
        F.count("*").alias("messages"), F.min("publish_time").alias("first_seen"), F.max("publish_time").alias("last_seen"))
