"""Link tool calls with their results and write them as ordered, canonical JSON messages.

Calls and results are matched by their identifier. A call may use the result of an earlier call; it is
then placed after it. Arguments are checked against the tool's parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.llm.sharding import number_rows
from bookline.plans.workspace import run_dir, write_table

# What the types of a parameter look like as types of a parsed JSON value.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls must come before each of `calls` (conv_id, call_id, after): (conv_id, call_id, depth).

    `after` names the call whose result a call uses, or is null. Each round doubles the distance over
    which a call looks back, so a chain of n calls takes about log2(n) rounds. Calls that wait for
    themselves, directly or through others, have the depth null. An `after` that names no call of
    the conversation counts as null.
    """
    folder = run_dir(calls.sparkSession, "call-depths")
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("_known"))
    known = calls.join(ids, ["conv_id", "after"], "left")
    after = F.when(F.col("_known") == 1, F.col("after")).alias("after")
    steps = known.select("conv_id", "call_id", after).withColumn("depth", F.when(F.col("after").isNull(), 0).otherwise(1).cast("long"))
    steps, turn = write_table(steps, f"{folder}/0"), 0
    total = steps.count()
    while (1 << turn) <= total and not steps.where("after IS NOT NULL").isEmpty():
        back = steps.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("_next"), F.col("depth").alias("_more"))
        joined = steps.join(back, ["conv_id", "after"], "left")
        depth = F.col("depth") + F.coalesce("_more", F.lit(0))
        turn += 1
        steps = write_table(joined.select("conv_id", "call_id", F.col("_next").alias("after"), depth.alias("depth")), f"{folder}/{turn}")
    return steps.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments (variant), given an array of (name, type, required) structs."""
    given = arguments.cast("map<string, variant>")
    names = F.transform(parameters, lambda parameter: parameter["name"])

    def type_pattern(kind: Column) -> Column:
        pattern = F.lit(".*")
        for name, json_type in JSON_TYPES.items():
            pattern = F.when(kind == name, f"(?:{json_type})").otherwise(pattern)
        return pattern

    def error(parameter: Column) -> Column:
        value = F.element_at(given, parameter["name"])
        missing = ~F.map_contains_key(given, parameter["name"])
        fits = F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^"), type_pattern(parameter["type"]), F.lit("$")))
        return (
            F.when(missing & parameter["required"], F.concat(F.lit("missing "), parameter["name"]))
            .when(~missing & ~fits, F.concat(parameter["name"], F.lit(" is not "), parameter["type"]))
        )

    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda name: F.concat(F.lit("unknown "), name))
    return F.sort_array(F.concat(F.array_compact(F.transform(parameters, error)), unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Match `calls` with `results` and check them against `tools`; one row per call.

    - `calls`: conv_id, call_id, turn, tool, arguments (JSON text), after (a call_id or null)
    - `results`: conv_id, call_id, content
    - `tools`: tool, parameters (array of structs: name, type, required); one row per tool

    Returns conv_id, call_id, `place` (from 0 in each conversation; a call stands behind the one whose
    result it uses, and calls that wait for equally many others stand by turn), `status`, `errors` and `message`, the call with its result as JSON
    with sorted keys and no spaces. The status is the first of these that holds: `invalid_json` (no JSON
    object), `unknown_tool`, `invalid_arguments`, `circular`, `no_result`, `ok`.

    An identifier that occurs twice is one call: the earliest turn counts, then the smallest arguments. Of several
    results for one call, the smallest content counts. Results without a call are left out, and so are
    rows without conv_id or call_id. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    calls = calls.select(*key, F.struct("turn", "arguments", "tool", "after").alias("call")).dropna(subset=key)
    calls = calls.groupBy(key).agg(F.min("call").alias("call")).select(*key, "call.*")
    results = results.groupBy(key).agg(F.min("content").alias("content"), F.lit(True).alias("_answered"))

    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))
    calls = calls.withColumn("arguments", F.when(is_object, parsed))

    linked = (
        calls.join(call_depths(calls.select(*key, "after")), key)
        .join(results, key, "left")
        .join(tools.select("tool", "parameters"), "tool", "left")
    )
    errors = F.when(F.col("arguments").isNotNull() & F.col("parameters").isNotNull(), argument_errors(F.col("arguments"), F.col("parameters")))
    linked = linked.withColumn("errors", F.coalesce(errors, F.array().cast("array<string>")))
    status = (
        F.when(F.col("arguments").isNull(), "invalid_json")
        .when(F.col("parameters").isNull(), "unknown_tool")
        .when(F.size("errors") > 0, "invalid_arguments")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("_answered").isNull(), "no_result")
        .otherwise("ok")
    )
    # A parsed JSON object keeps its keys sorted, and so does the text made from it.
    message = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    linked = linked.select(*key, "turn", "depth", status.alias("status"), "errors", message.alias("message"))

    # Number all calls in one order and count from the first of each conversation: a long one takes many tasks.
    numbered, _ = number_rows(linked, [F.col("conv_id"), F.col("depth").asc_nulls_last(), F.col("turn"), F.col("call_id")])
    firsts = numbered.groupBy("conv_id").agg(F.min("row_number").alias("_first"))
    place = (F.col("row_number") - F.col("_first")).alias("place")
    return numbered.join(firsts, "conv_id").select(*key, place, "status", "errors", "message")
