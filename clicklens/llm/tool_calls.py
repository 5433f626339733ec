"""Tool calls of chats, linked to their results, checked and put in an order that respects what they build on."""

from __future__ import annotations

import json
import math
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from clicklens.llm.storage import stored

KEY = ["conv_id", "call_id"]
_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}
_KEYWORDS = {
    "type", "enum", "const", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "pattern",
    "minItems", "maxItems", "items", "minProperties", "maxProperties", "properties", "required", "additionalProperties",
    "allOf", "anyOf", "oneOf", "not",
}
_NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "format"}  # that check nothing
LINKS_PER_TASK = 500_000


def canonical_json(value: Any) -> str:
    """One spelling per value: keys in UTF-16 order, no spaces, whole numbers without a fraction."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{canonical_json(k)}:{canonical_json(value[k])}" for k in sorted(value, key=lambda k: k.encode("utf-16-be", "surrogatepass"))) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical_json, value)) + "]"
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**53:
        value = int(value)
    return json.dumps(value, ensure_ascii=False, allow_nan=False)


def _object(pairs: list[tuple[str, Any]]) -> dict:
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _is(value: Any, kind: str) -> bool:
    if kind in ("number", "integer"):
        whole = isinstance(value, int) and not isinstance(value, bool)
        return whole or (isinstance(value, float) and math.isfinite(value) and (kind == "number" or value.is_integer()))
    return isinstance(value, _TYPES.get(kind, ()))


def _same(a: Any, b: Any) -> bool:
    """Equality of JSON values: 1 is 1.0 but not true."""
    return canonical_json(a) == canonical_json(b)


def schema_errors(value: Any, schema: Any, at: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema.

    A keyword that is not in ``_KEYWORDS`` or ``_NOTES``, an unknown type and a
    pattern that cannot be read are reported too, so nothing passes unchecked.
    """
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    out = [f"{at}: schema keyword {k} is not supported" for k in sorted(schema.keys() - _KEYWORDS - _NOTES)]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [*out, f"{at}: not {' or '.join(kinds)}"]
    listed = schema.get("enum", [value])
    if not any(_same(value, v) for v in listed) or not _same(value, schema.get("const", value)):
        out.append(f"{at}: not allowed")
    if _is(value, "number"):
        low, high = value < schema.get("minimum", value), value > schema.get("maximum", value)
        low |= "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"]
        high |= "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]
        out += [f"{at}: too {word}" for word, bad in (("small", low), ("large", high)) if bad]
    for kind, least, most in (("string", "minLength", "maxLength"), ("array", "minItems", "maxItems"), ("object", "minProperties", "maxProperties")):
        if _is(value, kind):
            size = len(value)
            out += [f"{at}: too {word}" for word, bad in (("short", size < schema.get(least, size)), ("long", size > schema.get(most, size))) if bad]
    if isinstance(value, str) and "pattern" in schema:
        try:
            if not re.search(schema["pattern"], value):
                out.append(f"{at}: does not match {schema['pattern']}")
        except re.error:
            out.append(f"{at}: schema pattern cannot be read")
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                out += schema_errors(v, known[k], f"{at}.{k}")
            elif others is False:
                out.append(f"{at}.{k}: unknown")
            else:
                out += schema_errors(v, others, f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        out += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{i}]")]
    out += [e for part in schema.get("allOf", []) for e in schema_errors(value, part, at)]
    for word, fits in (("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1)):
        if word in schema and not fits(sum(not schema_errors(value, part, at) for part in schema[word])):
            out.append(f"{at}: does not fit {word}")
    if "not" in schema and not schema_errors(value, schema["not"], at):
        out.append(f"{at}: not allowed")
    return out


def check_arguments(text: str | None, schema: str | None) -> tuple[str | None, list[str]]:
    """Canonical spelling of a call's arguments, NULL if they have none, and their problems."""
    try:
        value = json.loads(text or "", object_pairs_hook=_object)
        plain = canonical_json(value)
        plain.encode()
    except UnicodeEncodeError:
        return None, ["$: half a character"]
    except RecursionError:
        return None, ["$: nested too deeply"]
    except ValueError:
        return None, ["$: not JSON"]
    if schema is None:
        return plain, ["unknown tool"]
    try:
        return plain, [e.encode(errors="replace").decode() for e in schema_errors(value, json.loads(schema))]
    except RecursionError:
        return plain, ["$: nested too deeply"]
    except (ValueError, TypeError, AttributeError):
        return plain, ["schema cannot be read"]


@F.arrow_udf(StructType().add("arguments", StringType()).add("problems", ArrayType(StringType())))
def _checked(arguments: pa.Array, schema: pa.Array) -> pa.Array:
    found = [check_arguments(text, s) for text, s in zip(arguments.to_pylist(), schema.to_pylist())]
    return pa.array([{"arguments": a, "problems": p} for a, p in found], pa.struct([("arguments", pa.string()), ("problems", pa.list_(pa.string()))]))


@F.arrow_udf(StringType())
def _record(call_id: pa.Array, tool: pa.Array, arguments: pa.Array, result: pa.Array) -> pa.Array:
    """Canonical JSON of a call; its arguments are in canonical form already."""
    rows = zip(*(c.to_pylist() for c in (call_id, tool, arguments, result)))
    return pa.array([f'{{"arguments":{a or "null"},"id":{canonical_json(i)},"name":{canonical_json(t)},"result":{canonical_json(r)}}}' for i, t, a, r in rows], pa.string())


def _levels_by_rounds(calls: DataFrame, waiting: DataFrame) -> DataFrame:
    """Levels of calls that wait for others, one round of joins per level."""
    newest, level = calls, 0
    done = calls.select(*KEY, F.lit(0).alias("level")).limit(0)
    while not newest.isEmpty() and not waiting.isEmpty():
        level += 1
        open_ = stored(waiting.join(newest.select("conv_id", F.col("call_id").alias("on")), ["conv_id", "on"], "left_anti"), "call-links")
        newest = stored(waiting.select(*KEY).distinct().join(open_, KEY, "left_anti").withColumn("level", F.lit(level)), "call-levels")
        waiting, done = open_, done.unionByName(newest)
    return done


def _place(table: pa.Table) -> pa.Table:
    """Levels within one task: a call is placed once all it waits for are."""
    waits: dict[tuple, int] = {}
    after: dict[tuple, list] = {}
    for conv, call, on in zip(*(table[c].to_pylist() for c in ("conv_id", "call_id", "on"))):
        waits[conv, call] = waits.get((conv, call), 0) + 1
        after.setdefault((conv, on), []).append((conv, call))
    level = {k: 0 for k in after if k not in waits}
    queue = list(level)
    for k in queue:
        for call in after.get(k, ()):
            level[call] = max(level.get(call, 0), level[k] + 1)
            waits[call] -= 1
            if not waits[call]:
                queue.append(call)
    placed = [k for k in queue if k in waits]
    columns = [pa.array([k[i] for k in placed], table.schema.field(c).type) for i, c in enumerate(KEY)]
    return pa.table([*columns, pa.array([level[k] for k in placed], pa.int32())], [*KEY, "level"])


def call_levels(calls: DataFrame) -> DataFrame:
    """``level`` of every call: 0 if it builds on no other, else one more than the deepest call it builds on.

    Whole conversations are dealt to tasks of about ``LINKS_PER_TASK`` links.  A
    conversation with more links than that is placed level by level in joins.
    Calls in a circle, and those that build on them, get no level.
    """
    links = calls.select(*KEY, F.explode(F.array_distinct("builds_on")).alias("on"))
    there = calls.select("conv_id", F.col("call_id").alias("on"))
    waiting = stored(links.join(there, ["conv_id", "on"]).select(*KEY, "on"), "call-links")
    first = stored(calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    long = stored(waiting.groupBy("conv_id").count().filter(F.col("count") > LINKS_PER_TASK).select("conv_id"), "long-conversations")
    tasks = 1 + waiting.count() // LINKS_PER_TASK
    kinds = ", ".join(f"{c} {calls.schema[c].dataType.simpleString()}" for c in KEY)
    short = waiting.join(long, "conv_id", "left_anti").groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(tasks)).alias("task"))
    placed = first.unionByName(short.applyInArrow(_place, f"{kinds}, level int"))
    if long.isEmpty():
        return placed
    return placed.unionByName(_levels_by_rounds(first.join(long, "conv_id", "left_semi"), waiting.join(long, "conv_id", "left_semi")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, its place in the order, its problems and its canonical JSON.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments`` (JSON
    text) and ``builds_on`` (ids of calls whose results it uses).  ``results``:
    ``conv_id``, ``call_id``, ``turn``, ``result``.  ``tools``: ``tool``, ``schema``.
    Sorting a conversation by ``level``, ``turn`` and ``call_id`` puts every call
    after those it builds on.

    Odd input: a repeated call or result counts once, the first by turn and
    text.  A call without an id is dropped, since nothing can refer to it.  A
    call without a result keeps NULL there; results without a call are left
    out.  References to missing calls, circles, unknown tools and arguments
    that are not JSON, cannot be written as UTF-8 or break the schema are
    listed in ``problems``, as are parts of a schema that cannot be checked.
    """
    first = lambda df, *cols: df.filter("conv_id is not null and call_id is not null").groupBy(*KEY).agg(F.min(F.struct("turn", *cols)).alias("c")).select(*KEY, "c.*")
    calls = stored(first(calls, "tool", "arguments", "builds_on"), "calls")
    answers = first(results, "result").select(*KEY, F.col("turn").alias("result_turn"), "result")
    linked = calls.hint("shuffle_hash").join(answers, KEY, "left").join(call_levels(calls), KEY, "left").join(tools.groupBy("tool").agg(F.min("schema").alias("schema")), "tool", "left")
    known = calls.select(*KEY, F.explode("builds_on").alias("on")).join(calls.select("conv_id", F.col("call_id").alias("on")), ["conv_id", "on"], "left_anti").groupBy(*KEY).agg(F.count("*").alias("lost"))
    linked = linked.join(known, KEY, "left").withColumn("checked", _checked("arguments", "schema"))
    more = F.array_compact(F.array(F.when(F.col("lost") > 0, "builds on a missing call"), F.when(F.col("level").isNull(), "builds on itself")))
    return linked.select(*KEY, "turn", "result_turn", "level", "tool", F.concat("checked.problems", more).alias("problems"), _record("call_id", "tool", "checked.arguments", "result").alias("record"))
