"""Field profiles and groups of similar names against plain Python."""

import json
import os

import pytest

from tessera.operators.fields import fields_of
from tessera.operators.similar import groups_of_similar_names
from tessera.plans.readings import topic_field_profile
from tessera.plans.tables import people_duplicate_groups


def test_fields_of_messages():
    assert fields_of(b' {"a": 1, "a": "x", "b": {"c d": 1e2, "": null}, "l": [{"z": 1}], "t": true}\n') == {
        (("a",), "integer"), (("a",), "string"), (("b",), "object"), (("b", "c d"), "number"), (("b", ""), "null"),
        (("l",), "array"), (("t",), "boolean")}
    assert fields_of(b'{"n": ' + b"9" * 5000 + b', "\\ud800": 0}') == {(("n",), "integer"), (("?",), "integer")}
    for broken in (b"", b"[1]", b"null", b'{"a":1} x', b'{"a":NaN}', b"\xff{}", b"{'a':1}", b'{"a":' * 9999):
        assert fields_of(broken) == set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_the_topic(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected, seen = {}, set()
    for m in spark.read.parquet(f"{folder}/reading_messages.parquet").collect():
        try:
            document = json.loads(bytes(m.data).decode(), parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if not isinstance(document, dict) or m.message_id in seen:
            continue
        seen.add(m.message_id)
        for name, value in document.items():
            kind = {str: "string", int: "integer", float: "number", dict: "object", list: "array", bool: "boolean"}.get(
                type(value), "null")
            expected.setdefault((name, kind), []).append(m.publish_time)
    found = {(r.path[0], r.type): (r.messages, r.first_seen, r.last_seen)
             for r in topic_field_profile(spark, folder).collect() if len(r.path) == 1}
    assert found == {k: (len(v), min(v), max(v)) for k, v in expected.items()}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(people):
    """``people`` maps a node to its block and name."""
    root = {i: i for i in people}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    nodes = sorted(people)
    for n, i in enumerate(nodes):
        for j in nodes[n + 1:]:
            if people[i][0] == people[j][0] and one_apart(people[i][1], people[j][1]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    groups = {}
    for i in nodes:
        groups.setdefault(find(i), []).append(i)
    return {i: (root, len(own)) for root, own in groups.items() if len(own) > 1 for i in own}


def test_similar_names(spark):
    names = ["", "a", "b", "ab", "ba", "abc", "bcd", "xabc", "é🙂", "é", "🙂é", "abcdef", "bcdefg", "abcdeg", "n" * 400]
    people = {i: (i % 2, name) for i, name in enumerate(names * 2 + names[:5])}
    rows = spark.createDataFrame([(i, *v) for i, v in people.items()], "id long, age int, name string")
    found = {r.id: (r.group_id, r.group_size) for r in groups_of_similar_names(rows, "id", "age", "name").collect()}
    assert found == plain_groups(people)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_groups(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    people = {r.person_id: (r.age, r.full_name.lower().strip(" "))
              for r in spark.read.parquet(f"{folder}/people.parquet").collect()
              if r.full_name is not None and r.age is not None and r.full_name.strip(" ")}
    found = {r.person_id: (r.group_id, r.group_size) for r in people_duplicate_groups(spark, folder).collect()}
    assert found == plain_groups(people) and found
