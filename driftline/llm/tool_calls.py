"""Links tool calls to their results, orders them by what they build on, and validates them.

Calls and results meet by conversation and call id. A call's level is the longest chain of calls
that it builds on, so that ordering by level and call id is a topological order. Arguments are
checked against the schema of their tool and written as canonical JSON: sorted keys, no spaces.

Every call keeps its row. `problem` names the first fault: a call id used twice, arguments that
are no JSON object, an unknown tool, a schema fault, calls that build on each other in a circle,
or no result. A null id links to nothing. Results without a call have a row of their own, with
the problem "no call". A call that names an unknown call does not wait for it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.storage import checkpoint_root, new_run_dir

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


# Calls of one conversation that a task orders: ids alone, about 200 bytes each.
MOST_CALLS = 500_000


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_fault(arguments: object, schema: dict | None) -> str | None:
    """The first way in which `arguments` break a JSON schema with properties, types and required names."""
    if not isinstance(arguments, dict):
        return "arguments are no object"
    if schema is None:
        return "unknown tool"
    properties = schema.get("properties", {})
    for name in schema.get("required", []):
        if name not in arguments:
            return f"missing {name}"
    for name in sorted(arguments):
        if name not in properties:
            return f"unknown argument {name}"
        kind, value = properties[name].get("type"), arguments[name]
        if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind != "boolean"):
            return f"{name} is no {kind}"
    return None


def order(calls: Iterable[tuple[str, list[str] | None]]) -> dict[str, int]:
    """The level of each call id outside circles, from pairs of an id and the ids that it builds on."""
    needs: dict[str, set[str]] = defaultdict(set)
    for call_id, after in calls:
        needs[call_id].update(() if after is None else after)
    waiting = defaultdict(list)
    for call_id, own in needs.items():
        own.intersection_update(needs)
        for need in own:
            waiting[need].append(call_id)
    levels = {}
    ready, level = [c for c, own in needs.items() if not own], 0
    while ready:
        levels.update(dict.fromkeys(ready, level))
        freed = []
        for done in ready:
            for call_id in waiting[done]:
                needs[call_id].discard(done)
                if not needs[call_id]:
                    freed.append(call_id)
        ready, level = freed, level + 1
    return levels


def _levels(calls: DataFrame, most_calls: int) -> DataFrame:
    """conv_id, call_id and level of all calls outside circles.

    The ids of a conversation are ordered in one task. Conversations of more than `most_calls` rows do not go there.
    """
    calls = calls.select("conv_id", "call_id", "after").filter("call_id is not null and conv_id is not null")
    # At most one conversation per `most_calls` rows, so this table is small.
    large = F.broadcast(calls.groupBy("conv_id").count().filter(F.col("count") > most_calls).select("conv_id").checkpoint())

    @F.pandas_udf("array<struct<call_id:string,level:int>>")
    def ordered(conversations: pd.Series) -> pd.Series:
        return pd.Series([[{"call_id": c, "level": n} for c, n in order((x["call_id"], x["after"]) for x in own).items()] for own in conversations])

    own = calls.join(large, "conv_id", "left_anti").groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "after")).alias("calls"))
    levels = own.select("conv_id", F.inline(ordered("calls")))
    return levels if large.isEmpty() else levels.union(_levels_in_rounds(calls.join(large, "conv_id", "left_semi")))


def _levels_in_rounds(calls: DataFrame) -> DataFrame:
    """The same for conversations of any size; each round settles one level and stores it."""
    key = ["conv_id", "call_id"]
    folder = new_run_dir(calls.sparkSession, "call-levels")
    known = calls.select(*key).distinct()
    needs = calls.select(*key, F.explode("after").alias("need")).distinct()
    needs = needs.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi").checkpoint()
    settled, level = known.join(needs, key, "left_anti").checkpoint(), 0
    while not settled.isEmpty():
        settled.withColumn("level", F.lit(level)).write.mode("append").parquet(folder)
        left = needs.join(settled.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti").checkpoint()
        settled = needs.select(*key).distinct().join(left, key, "left_anti").checkpoint()
        needs, level = left, level + 1
    return calls.sparkSession.read.schema("conv_id string, call_id string, level int").parquet(folder) if level else settled.withColumn("level", F.lit(0))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], most_calls: int = MOST_CALLS) -> DataFrame:
    """Link `calls` (conv_id, call_id, tool, arguments, after) with `results` (conv_id, call_id, content).

    `after` lists the calls that a call builds on. Returns conv_id, level, call_id, message (the
    linked call as canonical JSON) and problem (null if there is none).
    """
    checkpoint_root(calls.sparkSession)
    key = ["conv_id", "call_id"]

    @F.pandas_udf("struct<message:string,problem:string>")
    def message(ids: pd.Series, tools: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = []
        for call_id, tool, text, content in zip(ids, tools, arguments, contents):
            try:
                read = json.loads(text or "")
            except ValueError:
                read = None
            line = canonical({"arguments": text if read is None else read, "id": call_id, "result": content, "tool": tool})
            rows.append((line, schema_fault(read, schemas.get(tool))))
        return pd.DataFrame(rows, columns=["message", "problem"])

    repeated = calls.groupBy(*key).agg((F.count("*") > 1).alias("repeated"))
    first = results.groupBy(*key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    called = calls.select(*key, "tool", "arguments").join(repeated, key, "left").join(_levels(calls, most_calls), key, "left").join(first, key, "left")
    called = called.withColumn("m", message("call_id", "tool", "arguments", "content")).select(
        "conv_id",
        "level",
        "call_id",
        "m.message",
        F.when(F.col("repeated"), "repeated call id")
        .when(F.col("m.problem").isNotNull(), F.col("m.problem"))
        .when(F.col("call_id").isNotNull() & F.col("level").isNull(), "circular calls")
        .when(F.col("answered").isNull(), "no result")
        .alias("problem"),
    )
    lost = results.join(calls.select(*key), key, "left_anti").select(
        "conv_id", F.lit(None).cast("int"), "call_id", F.lit(None).cast("string"), F.lit("no call")
    )
    return called.union(lost)
