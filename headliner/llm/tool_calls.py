"""Tool calls of conversations, linked to their results and written as canonical JSON.

An assistant message may hold `{"tool_calls": [{"id", "name", "arguments", "needs"}]}`, where
`needs` lists ids of calls of the same message whose results a call uses. A tool message holds
`{"tool_call_id", "content"}`. Each call is joined to its result by conversation and identifier,
put after the calls it needs, checked against the parameters of its tool and serialised with
sorted keys and no white space. All of it is Spark functions and joins.

Messages that are null, not JSON or without calls give no rows. `problem` names the first fault:
`no id`, `repeated id`, `cycle`, `unknown need`, `unknown tool`, `arguments`, `missing <parameter>`,
`type of <parameter>`, `unknown parameter <name>` or `no result`. Of several results the earliest
counts, ties by content. Faulty calls are returned too, with what they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALLS = ("struct<tool_calls:array<struct<id:string,name:string,arguments:variant,"
         "needs:array<string>>>>")
RESULT = "struct<tool_call_id:string,content:string>"
#: JSON kinds a parameter may have, with the beginnings of the types Spark tells for them.
KINDS = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DECIMAL", "DOUBLE"),
         "boolean": ("BOOLEAN",), "array": ("ARRAY",), "object": ("OBJECT",)}


def in_order(calls: Column) -> Column:
    """Ids of a message's calls, each after those it needs; calls on a cycle are left out."""
    ids = F.transform(calls, lambda c: c["id"])
    needs = lambda c: F.array_intersect(F.coalesce(c["needs"], F.array().cast("array<string>")), ids)
    ready = lambda done: F.filter(calls, lambda c: ~F.array_contains(done, c["id"]) & (
        F.size(F.array_except(needs(c), done)) == 0))
    return F.aggregate(calls, F.array().cast("array<string>"), lambda done, _: F.concat(
        done, F.array_distinct(F.transform(ready(done), lambda c: c["id"]))))


def link_tool_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each call of `messages` (conv_id, turn, role, text).

    `parameters` has tool, parameter, kind (see KINDS) and required. Returns conv_id, turn, step
    (place among the message's calls from 1; null on a cycle), call_id, tool, problem and json.
    """
    calls = messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.from_json("text", CALLS)["tool_calls"].alias("calls")) \
        .where(F.size("calls") > 0).withColumn("calls", F.filter("calls", lambda c: c.isNotNull()))
    usable = F.filter("calls", lambda c: c["id"].isNotNull())
    calls = calls.withColumns({"order": in_order(usable), "ids": F.transform(usable, lambda c: c["id"])}) \
        .select("conv_id", "turn", "order", "ids", F.explode("calls").alias("call")) \
        .select("conv_id", "turn", F.col("call.id").alias("call_id"), F.col("call.name").alias("tool"),
                F.nullif(F.array_position("order", F.col("call.id")), F.lit(0)).cast("int").alias("step"),
                F.col("call.arguments").alias("arguments"),
                (F.size(F.filter("ids", lambda i: i == F.col("call.id"))) > 1).alias("repeated"),
                (F.size(F.array_except(F.coalesce("call.needs", F.array().cast("array<string>")),
                                       F.col("ids"))) > 0).alias("unknown_need"))
    results = messages.where("role = 'tool'").select(
        "conv_id", "turn", F.from_json("text", RESULT).alias("r")).where("r.tool_call_id IS NOT NULL") \
        .groupBy("conv_id", F.col("r.tool_call_id").alias("call_id")) \
        .agg(F.min(F.struct("turn", "r.content")).alias("result"))
    tools = parameters.groupBy("tool").agg(F.sort_array(F.collect_set(
        F.struct("parameter", "kind", "required"))).alias("parameters"))
    linked = calls.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "left") \
        .join(tools, "tool", "left") \
        .withColumn("given", F.from_json(F.to_json("arguments"), "map<string,variant>")) \
        .withColumn("types", F.transform_values("given", lambda _, v: F.schema_of_variant(v)))
    return linked.select("conv_id", "turn", "step", "call_id", "tool", _problem().alias("problem"),
                         F.to_json(F.struct("arguments", F.col("call_id").alias("id"),
                                            F.col("tool").alias("name"),
                                            F.col("result.content").alias("result"))).alias("json"))


def _problem() -> Column:
    """The first fault of a linked call; null if there is none."""
    kind = lambda p: F.get(F.filter(F.map_entries("types"), lambda e: e["key"] == p["parameter"]),
                           F.lit(0))["value"]
    fits = lambda p: F.exists(F.coalesce(F.create_map(*(x for k, v in KINDS.items() for x in (
        F.lit(k), F.array(*map(F.lit, v)))))[p["kind"]], F.array().cast("array<string>")),
        lambda start: F.startswith(kind(p), start))
    first = lambda wanted: F.get(F.filter("parameters", wanted), F.lit(0))["parameter"]
    missing = first(lambda p: p["required"] & kind(p).isNull())
    wrong = first(lambda p: kind(p).isNotNull() & ~fits(p))
    extra = F.array_min(F.array_except(F.map_keys("types"), F.transform("parameters", lambda p: p["parameter"])))
    return F.when(F.col("call_id").isNull(), "no id").when(F.col("repeated"), "repeated id") \
        .when(F.col("step").isNull(), "cycle").when(F.col("unknown_need"), "unknown need") \
        .when(F.col("parameters").isNull(), "unknown tool").when(F.col("types").isNull(), "arguments") \
        .when(missing.isNotNull(), F.concat(F.lit("missing "), missing)) \
        .when(wrong.isNotNull(), F.concat(F.lit("type of "), wrong)) \
        .when(extra.isNotNull(), F.concat(F.lit("unknown parameter "), extra)) \
        .when(F.col("result").isNull(), "no result")
