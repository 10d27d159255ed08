"""Link the tool calls of chats to their results, in an order in which they can be run again.

Calls and results are joined by conversation and identifier. An identifier may
start again in a later turn: its results then belong to the latest turn that
asked, the first result to the first call and so on. A call may use
another call's result by writing ``${identifier}`` in its arguments; the level
of a call is the longest chain of such uses below it, so sorting by level puts
every call behind those that it needs. Arguments are checked against the
tool's schema, and each link is one line of canonical JSON: keys sorted, no
white space between values.

Windows span one identifier of a conversation, never the whole, so a very long
one is split over tasks like any other rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import WorkTables

REFERENCE = r"\$\{([^{}]+)\}"

# A call is known by its identifier, by which time the identifier is asked for (round), and its place in that turn.
KEY = ["conv_id", "call_id", "round", "nth"]
# A needed call is the first of its turn.
NEEDED = ["conv_id", "needed", "needed_round"]

# JSON Schema type names and how Spark names the types of parsed JSON values.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}


def argument_errors(arguments: Column, name: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's arguments (JSON text), as a list of short messages.

    ``schemas`` maps each tool to an object schema with properties (type, enum)
    and required. An argument that uses another call's result fits any type.
    """
    parsed = F.try_parse_json(arguments)
    kind = lambda value: F.schema_of_variant(value)
    cases = F.when(parsed.isNull(), F.array(F.lit("arguments are no JSON")))
    cases = cases.when(~kind(parsed).startswith("OBJECT"), F.array(F.lit("arguments are no object")))
    for tool, schema in schemas.items():
        properties = schema.get("properties", {})
        found = []
        for key, rule in properties.items():
            value = F.try_variant_get(parsed, f"$['{key}']", "variant")
            text = F.try_variant_get(parsed, f"$['{key}']", "string")
            plain = value.isNotNull() & ~F.coalesce(text.rlike(f"^{REFERENCE}$"), F.lit(False))
            if key in schema.get("required", ()):
                found.append(F.when(value.isNull(), F.lit(f"{key} is missing")))
            if "type" in rule:
                found.append(F.when(plain & ~kind(value).rlike(f"^{TYPES[rule['type']]}$"), F.lit(f"{key} is no {rule['type']}")))
            if "enum" in rule:
                found.append(F.when(plain & ~F.coalesce(text.isin(*map(str, rule["enum"])), F.lit(False)), F.lit(f"{key} is no allowed value")))
        unknown = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, properties)).cast("array<string>"))
        unknown = F.transform(F.array_sort(unknown), lambda key: F.concat(key, F.lit(" is unknown")))
        cases = cases.when(name == tool, F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown))
    return cases.otherwise(F.array(F.lit("tool is unknown")))


def _pairs(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls with their results, by ``KEY``; either may be missing. ``asked`` tells whether the identifier has any call."""
    each = calls.select("conv_id", "call_id", "turn", F.lit(0).alias("kind"), "place", F.xxhash64("name", "arguments").alias("tie"), "call", F.lit(None).cast("string").alias("text"))
    each = each.unionByName(
        results.select("conv_id", "call_id", "turn", F.lit(1).alias("kind"), F.lit(0).alias("place"), F.xxhash64("text").alias("tie"), "text"),
        allowMissingColumns=True,
    )
    same = Window.partitionBy("conv_id", "call_id")
    running = same.orderBy(F.col("turn").asc_nulls_last(), "kind", "place", "tie")
    follows = (F.lag("kind").over(running) == 0) & F.lag("turn").over(running).eqNullSafe(F.col("turn"))
    each = each.withColumn("starts", ((F.col("kind") == 0) & ~F.coalesce(follows, F.lit(False))).cast("int"))
    each = each.withColumn("round", F.sum("starts").over(running.rowsBetween(Window.unboundedPreceding, 0)))
    each = each.withColumn("early", F.col("round") == 0).withColumn("round", F.greatest("round", F.lit(1)))
    alike = Window.partitionBy("conv_id", "call_id", "round", "kind").orderBy("early", F.col("turn").asc_nulls_last(), "place", "tie")
    each = each.withColumn("nth", F.row_number().over(alike)).withColumn("asked", F.max("starts").over(same) == 1)
    of = lambda kind, value: F.first(F.when(F.col("kind") == kind, value), ignorenulls=True)
    return each.groupBy(*KEY, "asked").agg(
        of(0, F.struct("turn", "place", "call.name", "call.arguments")).alias("c"), of(1, F.struct("turn", "text")).alias("result")
    )


def _needs(calls: DataFrame) -> DataFrame:
    """Which call each call needs: the latest of that identifier up to its own turn, or else the first."""
    uses = calls.select(*KEY, "turn", F.explode("uses").alias("needed"), F.lit(1).alias("kind"))
    asked = calls.filter("nth = 1").select("conv_id", "turn", F.col("call_id").alias("needed"), F.lit(0).alias("kind"), F.col("round").alias("at"))
    running = Window.partitionBy("conv_id", "needed").orderBy(F.col("turn").asc_nulls_last(), "kind").rowsBetween(Window.unboundedPreceding, 0)
    latest = uses.unionByName(asked, allowMissingColumns=True).withColumn("latest", F.max("at").over(running)).filter("kind = 1")
    # A call that names its own identifier means the time before.
    at = F.when(F.col("needed") == F.col("call_id"), F.col("round") - 1).otherwise(F.col("latest"))
    return latest.select(*KEY, "needed", F.greatest(at, F.lit(1)).alias("needed_round"))


def _chain_ends(chains: DataFrame, work: WorkTables) -> DataFrame:
    """Follow calls that need one call each to the end of their chain, at twice the distance in each step.

    ``chains`` has ``KEY`` and the call that is needed (needed, needed_round).
    Returns them with the first call down the chain that needs none or several,
    and the steps to it. A ring has no such call and keeps pointing at itself.
    """
    ahead = work.save(chains.withColumn("steps", F.lit(1)))
    longest = ahead.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        beyond = ahead.filter("nth = 1").select(
            "conv_id", F.col("call_id").alias("needed"), F.col("round").alias("needed_round"), F.struct("needed", "needed_round", "steps").alias("beyond")
        )
        joined = ahead.join(beyond, NEEDED, "left")
        if joined.filter("beyond is not null").isEmpty():
            break
        further = lambda name: F.coalesce(F.col(f"beyond.{name}"), F.col(name)).alias(name)
        steps = F.col("steps") + F.coalesce("beyond.steps", F.lit(0))
        before, ahead = ahead, work.save(joined.select(*KEY, further("needed"), further("needed_round"), steps.alias("steps")))
        work.drop(before)
    return ahead


def _levels(calls: DataFrame, work: WorkTables) -> DataFrame:
    """The level of every call (``KEY``, level); calls that wait for themselves or for an unknown call have none.

    Chains are shortened first, so the rounds below run only over calls that
    need several others.
    """
    needs = work.save(_needs(calls))
    waiting = work.save(needs.groupBy(*KEY).agg(F.count("*").alias("needs"), F.first(F.struct("needed", "needed_round")).alias("one")))
    chains = _chain_ends(waiting.filter("needs = 1").select(*KEY, "one.*"), work)
    ends = chains.filter("nth = 1").select(
        "conv_id", F.col("call_id").alias("needed"), F.col("round").alias("needed_round"), F.struct("needed", "needed_round", "steps").alias("end")
    )
    several = waiting.filter("needs > 1").select(*KEY, "needs")
    direct = F.struct("needed", "needed_round", F.lit(0).alias("steps"))
    waits = needs.join(several, KEY).join(ends, NEEDED, "left").select(*KEY, "needs", F.coalesce("end", direct).alias("end"))
    waits = work.save(waits.select(*KEY, "needs", "end.*"))

    as_needed = lambda levels: levels.filter("nth = 1").select("conv_id", F.col("call_id").alias("needed"), F.col("round").alias("needed_round"), "level")
    settled = work.save(calls.join(waiting, KEY, "left_anti").select(*KEY, F.lit(0).alias("level")))
    while not waits.isEmpty():
        met = waits.join(as_needed(settled), NEEDED).groupBy(*KEY, "needs").agg(F.count("*").alias("met"), F.max(F.col("level") + F.col("steps")).alias("level"))
        following = work.save(met.filter("met = needs").select(*KEY, (F.col("level") + 1).alias("level")))
        if following.isEmpty():
            break
        settled = settled.unionByName(following)
        before, waits = waits, work.save(waits.join(following, KEY, "left_anti"))
        work.drop(before)
    chained = chains.join(as_needed(settled), NEEDED).select(*KEY, (F.col("level") + F.col("steps")).alias("level"))
    levels = work.save(settled.unionByName(chained))
    work.keep(levels)
    return levels


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call and per result without a call, in running order.

    ``messages`` has conv_id, turn, text, tool_calls (a list of id, name and
    arguments as JSON text) and tool_call_id, which a result carries; other
    columns are ignored. No call or result is left out. Where messages of one turn
    ask for the same identifier, nothing tells whose result is whose: they are
    paired in a fixed but arbitrary order.

    Returns conv_id, level, turn, call_id, name, status (linked, unanswered,
    orphan for a result without a call, repeated for a further result of
    answered calls, blocked for a call that needs itself or an unknown call,
    unidentified for a call or result without a conversation and a call without
    an identifier), errors of the arguments, and record, the link as canonical
    JSON. Rows are sorted by conversation, level and turn, those without a
    level last.
    """
    work = WorkTables(messages.sparkSession, "tool-calls")
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    calls = calls.select("*", F.col("call.id").alias("call_id"), "call.name", "call.arguments")
    results = messages.filter("tool_call_id is not null").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    pairs = _pairs(calls.filter(identified), results.filter(identified))
    uses = F.array_distinct(F.regexp_extract_all("c.arguments", F.lit(REFERENCE), 1))
    keyed = work.save(pairs.filter("c is not null").select(*KEY, "c.turn", uses.alias("uses")))
    linked = pairs.join(_levels(keyed, work), KEY, "left").select("conv_id", "call_id", "asked", "level", "c.*", "result")
    others = calls.filter(~identified).select("conv_id", "call_id", "turn", "place", "name", "arguments")
    others = others.unionByName(results.filter(~identified).select("conv_id", "call_id", F.struct("turn", "text").alias("result")), allowMissingColumns=True)
    linked = linked.unionByName(others, allowMissingColumns=True)
    status = (
        F.when(F.col("asked").isNull(), "unidentified")
        .when(F.col("place").isNull(), F.when(F.col("asked"), "repeated").otherwise("orphan"))
        .when(F.col("level").isNull(), "blocked")
        .when(F.col("result").isNull(), "unanswered")
        .otherwise("linked")
    )
    as_value = lambda text: F.coalesce(F.try_parse_json(text), text.cast("variant"))
    record = F.struct(
        as_value(F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"), "name", as_value(F.col("result.text")).alias("result")
    )
    errors = F.when(F.col("place").isNotNull(), argument_errors(F.col("arguments"), F.col("name"), schemas)).otherwise(F.array().cast("array<string>"))
    rows = linked.select(
        "conv_id",
        "level",
        F.coalesce("turn", "result.turn").alias("turn"),
        "place",
        "call_id",
        "name",
        status.alias("status"),
        errors.alias("errors"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("record"),
    )
    return rows.orderBy("conv_id", F.col("level").asc_nulls_last(), "turn", "place", "call_id").drop("place")
