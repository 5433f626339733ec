import json
import random

import pytest

from clicklens.llm import tool_calls
from clicklens.llm.tool_calls import canonical_json, check_arguments, link_tool_calls, schema_errors

# The chats in this module are made up for the tests.
SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False, "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}}


def test_canonical_json_has_one_spelling():
    assert canonical_json(json.loads('{"b": 1.0, "a": [true, null, "é\\n"], "\\ue000": 1, "\\ud83d\\ude00": 2.5}')) == '{"a":[true,null,"é\\n"],"b":1,"😀":2.5,"":1}'


def test_schema_errors():
    assert schema_errors({"q": "x", "n": 2}, SCHEMA) == []
    assert schema_errors({"n": 0, "z": 1}, SCHEMA) == ["$.q: missing", "$.n: too small", "$.z: unknown"]
    assert schema_errors({"q": 1, "n": True}, SCHEMA) == ["$.q: not string", "$.n: not integer"]
    assert schema_errors([1, "a"], {"items": {"enum": [1]}}) == ["$[1]: not allowed"]


def test_calls_are_linked_ordered_and_checked(spark):
    ok = '{"n": 2.0, "q": "x"}'
    calls = [(1, "c", 1, "find", ok, ["b", "a"]), (1, "b", 2, "find", ok, ["a"]), (1, "a", 3, "find", ok, []), (1, "a", 9, "find", "again", []), (2, "a", 1, "find", '{"q": 1}', ["a"]), (2, "b", 1, "other", "{", ["zz"]), (2, "d", 1, "find", ok, ["a"]), (None, "a", 1, "find", ok, None), (3, "e", 1, None, None, None)]
    results = [(1, "a", 5, "late"), (1, "a", 4, "first"), (2, "b", 2, None), (7, "x", 1, "no call")]
    got = link_tool_calls(
        spark.createDataFrame([(*r, 0) for r in calls], "conv_id long, call_id string, turn int, tool string, arguments string, builds_on array<string>, level int"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn int, result string"),
        spark.createDataFrame([("find", json.dumps(SCHEMA))], "tool string, schema string"),
    ).collect()
    rows = {(r.conv_id, r.call_id): r for r in got}
    assert len(got) == 7 and [rows[1, k].level for k in "abc"] == [0, 1, 2]
    assert rows[1, "a"].record == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"first"}' and rows[1, "a"].problems == []
    assert rows[2, "a"].problems == ["$.q: not string", "builds on itself"] and rows[2, "d"].level is None
    assert rows[2, "b"].problems == ["$: not JSON", "builds on a missing call"] and rows[3, "e"].problems == ["$: not JSON"]


@pytest.mark.parametrize(
    ("text", "schema", "problems"),
    [
        ('{"q": "\\ud800"}', "{}", ["$: half a character"]),
        ("9" * 400, '{"type": "integer", "maximum": 5.5}', ["$: too large"]),
        ("1e999", "{}", ["$: not JSON"]),
        ("9" * 5000, "{}", ["$: not JSON"]),
        ("1", '{"type": "int"}', ["$: not int"]),
        ("true", '{"enum": [1]}', ["$: not allowed"]),
        ("1.0", '{"enum": [1], "const": 1}', []),
        ('"abc"', '{"pattern": "^b", "maxLength": 2}', ["$: too long", "$: does not match ^b"]),
        ('"abc"', '{"pattern": "("}', ["$: schema pattern cannot be read"]),
        ("1", '{"anyOf": [{"type": "string"}, {"minimum": 2}]}', ["$: does not fit anyOf"]),
        ("1", '{"multipleOf": 2}', ["$: schema keyword multipleOf is not supported"]),
        ("1", "{", ["schema cannot be read"]),
        ("1", "[]", ["schema cannot be read"]),
        ("[" * 100_000 + "]" * 100_000, "{}", ["$: nested too deeply"]),
        (None, None, ["$: not JSON"]),
    ],
)
def test_no_arguments_stop_the_job(text, schema, problems):
    assert check_arguments(text, schema)[1] == problems


def levels(calls):
    """Longest way down from each call; calls that reach a circle have none."""
    known = {}

    def deep(k, path):
        if k in path:
            return None
        if k not in known:
            below = [deep((k[0], on), path | {k}) for on in calls[k] if (k[0], on) in calls]
            known[k] = None if None in below else max(below, default=-1) + 1
        return known[k]

    circles = {k for k in calls if deep(k, frozenset()) is None}
    return {k: None if k in circles else deep(k, frozenset()) for k in calls}


def test_levels_and_deep_records(spark, monkeypatch):
    rng = random.Random(8)
    calls = {(1, f"c{i}"): [f"c{i - 1}"] if i else [] for i in range(50)}
    for conv in range(2, 30):
        n = rng.randint(1, 12)
        calls |= {(conv, f"c{i}"): rng.sample([f"c{j}" for j in range(i + (rng.random() < 0.05))] + ["gone"], min(i, 2)) for i in range(n)}
    calls |= {(30, "a"): ["b"], (30, "b"): ["a"], (30, "c"): ["a"], (30, "d"): []}
    deep = "[" * 900 + "]" * 900
    rows = spark.createDataFrame([(*k, 1, "t", deep, on) for k, on in calls.items()], "conv_id long, call_id string, turn int, tool string, arguments string, builds_on array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn int, result string")
    tools = spark.createDataFrame([("t", "{}")], "tool string, schema string")
    want = levels(calls)
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(rows, results, tools).collect()}
    assert {k: r.level for k, r in got.items()} == want
    assert {r.record for k, r in got.items() if k == (30, "d")} == {f'{{"arguments":{deep},"id":"d","name":"t","result":null}}'}
    monkeypatch.setattr(tool_calls, "LINKS_PER_TASK", 8)  # longer conversations are placed in joins
    some = {k: on for k, on in calls.items() if k[0] > 1}
    found = tool_calls.call_levels(rows.filter("conv_id > 1")).collect()
    assert {(r.conv_id, r.call_id): r.level for r in found} == {k: v for k, v in want.items() if k in some and v is not None}
