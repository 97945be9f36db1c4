"""Chat transcripts with tool calls as canonical JSON lines in a valid order.

Calls and results are linked by a hash join on conversation and call identifier.  A result depends on
its call, so its place is right after the call, wherever the transcript had it.  Arguments are
checked against the tool's schema.  Nothing is gathered per conversation, so one may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwell.functions.jsonval import as_object, json_kind, member_kind, parse
from syncwell.llm.storage import written


def canonical(text: Column) -> Column:
    """JSON text with sorted keys and no white space; a JSON string of the text if it is not JSON."""
    parsed = parse(text)
    return F.when(parsed.isNull(), F.to_json(text.cast("variant"))).otherwise(F.to_json(parsed))


def argument_problems(arguments: Column, types: Column, required: Column) -> Column:
    """What is wrong with JSON ``arguments``: ``unknown_tool`` (no schema), ``not_an_object``,
    ``missing:f``, ``unexpected:f`` or ``type:f``; empty when they are valid."""
    given = as_object(parse(arguments))
    named = lambda kind, names: F.transform(names, lambda n: F.concat(F.lit(kind), n))
    return (
        F.when(types.isNull(), F.array(F.lit("unknown_tool")))
        .when(F.coalesce(json_kind(arguments), F.lit("")) != "object", F.array(F.lit("not_an_object")))
        .otherwise(F.concat(
            named("missing:", F.array_sort(F.array_except(required, F.map_keys(given)))),
            named("unexpected:", F.array_sort(F.array_except(F.map_keys(given), F.map_keys(types)))),
            named("type:", F.array_sort(F.map_keys(F.map_filter(
                given, lambda k, v: types[k].isNotNull() & (member_kind(v) != types[k]))))))))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, tool call and tool result: conv_id, at, step, kind, call_id, json, problems.

    ``messages`` has conv_id, turn, role, text, calls (array of id, name and arguments as JSON text)
    and result_of (the identifier of the call that a tool message answers, else null).  ``tools`` has
    tool, field, type (a JSON type name) and required.  Ordered by (at, step), every result follows
    its call: ``at`` is the turn of the message, or of the call that a result answers, and ``step`` is
    0 for messages and 2n-1 and 2n for the n-th call and its result.

    A result without a call stays at its turn with the problem ``no_call``; a call without a result
    has ``no_result``.  If a conversation repeats an identifier, the first call is the one answered,
    and later ones have ``repeated_id``.  Null texts give JSON null; repeated messages stay."""
    schemas = tools.where("tool is not null and field is not null").groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("field", "type"))).alias("types"),
        F.array_distinct(F.collect_list(F.when(F.col("required"), F.col("field")))).alias("required"))
    plain = messages.where("result_of is null and (text is not null or calls is null or size(calls) = 0)").select(
        "conv_id", F.col("turn").alias("at"), F.lit(0).alias("step"), F.lit("message").alias("kind"),
        F.lit(None).cast("string").alias("call_id"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"),
        F.array().cast("array<string>").alias("problems"))
    calls = written(
        messages.select("conv_id", "turn", F.posexplode("calls").alias("n", "call"))
        .select("conv_id", "turn", (2 * F.col("n") + 1).alias("step"), "call.*"), "calls")
    results = messages.where("result_of is not null").select("conv_id", "turn", "text", F.col("result_of").alias("id"))
    # The first call of each identifier.  All copies of a repeated call share its place.
    places = calls.where("id is not null").groupBy("conv_id", "id").agg(
        F.min(F.struct("turn", "step")).alias("place"))
    answered = results.select("conv_id", "id").distinct().withColumn("answered", F.lit(True))
    call_rows = (
        calls.join(places, ["conv_id", "id"], "left").join(answered, ["conv_id", "id"], "left")
        .join(schemas, F.col("name") == F.col("tool"), "left")
        .select(
            "conv_id", F.col("turn").alias("at"), "step", F.lit("call").alias("kind"), F.col("id").alias("call_id"),
            F.concat(F.lit('{"arguments":'), F.coalesce(canonical(F.col("arguments")), F.lit("null")),
                     F.lit(',"id":'), _text(F.col("id")), F.lit(',"name":'), _text(F.col("name")), F.lit("}")).alias("json"),
            F.concat(
                argument_problems(F.col("arguments"), F.col("types"), F.col("required")),
                F.when(F.col("place") != F.struct("turn", "step"), F.array(F.lit("repeated_id")))
                .when(F.col("answered").isNull(), F.array(F.lit("no_result")))
                .otherwise(F.array().cast("array<string>"))).alias("problems")))
    result_rows = results.join(places, ["conv_id", "id"], "left").select(
        "conv_id", F.coalesce("place.turn", "turn").alias("at"), F.coalesce(F.col("place.step") + 1, F.lit(0)).alias("step"),
        F.lit("result").alias("kind"), F.col("id").alias("call_id"),
        F.concat(F.lit('{"call_id":'), _text(F.col("id")), F.lit(',"content":'),
                 F.coalesce(canonical(F.col("text")), F.lit("null")), F.lit(',"role":"tool"}')).alias("json"),
        F.when(F.col("place").isNull(), F.array(F.lit("no_call"))).otherwise(F.array().cast("array<string>"))
        .alias("problems"))
    return plain.unionByName(call_rows).unionByName(result_rows)


def _text(value: Column) -> Column:
    return F.coalesce(F.to_json(value.cast("variant")), F.lit("null"))
