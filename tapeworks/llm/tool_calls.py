"""Link tool calls in chat conversations to their results using only built-in Spark functions.

A message has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``,
``name`` and ``arguments`` as JSON text) and ``tool_call_id``. A message with the role ``tool`` is
the result of the call it references. An argument ``"{{id}}"`` refers to another call's result.

A call may depend on earlier turns, which are already ordered, and on calls in the same message.
The topological sort therefore runs within a row and never needs to collect a whole conversation.

Ids are resolved on a narrow projection without texts or arguments, and the matches are joined back
to the calls and results. All other messages bypass these joins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    named_struct,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from tapeworks.llm.json_schemas import true_condition_names, find_schema_violations
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all, with_costly_columns
from tapeworks.storage.scratch import stage

# Sorting a conversation's events by these columns gives its transcript.
EVENT_ORDER_COLUMNS = ["turn", "message_key", "step"]

_CONTENT_COLUMNS = ["role", "text", "tool_calls", "tool_call_id"]
_REFERENCE_PATTERN = r'"\{\{([^"{}]+)\}\}"'


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Convert messages to ordered, validated events. ``tools`` maps tool names to JSON Schemas.

    Returns ``conv_id``, the ``EVENT_ORDER_COLUMNS``, ``kind`` (message, call or result),
    ``call_id``, ``tool``, ``problems`` and ``json``. Calls follow their message in dependency
    order, and each result follows its call. The JSON is canonical: keys sorted recursively, no
    whitespace, no trailing zeros, and missing fields omitted.

    Invalid events are flagged rather than dropped. A call's problems may be ``missing_id``,
    ``duplicate_id``, ``no_result``, ``cyclic``, ``unresolved_reference``, ``unknown_tool``,
    ``malformed_arguments`` and schema violations. A result's may be ``no_call``,
    ``duplicate_result`` and ``early_result``; with either of the first two it keeps its original
    position. If an id is reused, only its first call and first result are linked.

    Duplicate rows are removed. Distinct messages in the same turn are ordered by content hash, and
    null turns sort first. Null conversation ids form one conversation, a null call id never
    matches, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    messages = _deduplicate_messages(
        messages.select("conv_id", "turn", *_CONTENT_COLUMNS)
        .withColumn("message_key", xxhash64(to_json(struct(*_CONTENT_COLUMNS))))
        .withColumn("step", lit(0))
    )
    is_result = col("role").eqNullSafe("tool")
    calls = _explode_ordered_calls(messages)
    results = _with_join_key(messages.filter(is_result), col("tool_call_id"))
    narrow_calls = stage(calls.select("link", "place", "tool", "earlier_needs"))
    id_lookup = _build_hash_lookup(
        _find_first_occurrences(narrow_calls, results), "link"
    )
    unresolved = _build_hash_lookup(
        _find_unresolved_references(narrow_calls, id_lookup), "link", "place"
    )
    calls = _left_join_lookup(unresolved, _left_join_lookup(id_lookup, calls))
    message_events = _event(
        messages.filter(~is_result), "message", {}, content="text", role="role"
    )
    events = [
        message_events,
        _build_call_events(calls, tools),
        _build_result_events(_left_join_lookup(id_lookup, results)),
    ]
    columns = [
        "conv_id",
        *EVENT_ORDER_COLUMNS,
        "kind",
        "call_id",
        "tool",
        "problems",
        "json",
    ]
    return union_all(events).select(*columns)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. If few rows share a hash, only those rows are shuffled in full."""
    keyed = messages.withColumn("row_key", xxhash64("conv_id", "turn", "message_key"))
    duplicate_keys = keyed.groupBy("row_key").count().filter("count > 1").drop("count")
    duplicate_lookup = Lookup(duplicate_keys, ["row_key"])
    if duplicate_lookup.table.isEmpty():
        return messages
    if not duplicate_lookup.is_small:
        return stage(messages.distinct())
    deduplicated = stage(duplicate_lookup.join(keyed, "left_semi").distinct())
    return (
        duplicate_lookup.join(keyed, "left_anti")
        .unionByName(deduplicated)
        .drop("row_key")
    )


def _with_join_key(df: DataFrame, call_id: Column) -> DataFrame:
    """Add ``call_id``, the join key ``link``, and the per-conversation sort key ``place``."""
    join_key = struct("conv_id", call_id.alias("call_id"))
    return df.withColumns(
        {"call_id": call_id, "link": join_key, "place": struct(*EVENT_ORDER_COLUMNS)}
    )


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with an odd ``step`` so that its result can take the next one."""

    def with_dependencies(call: Column, position: Column) -> Column:
        arguments = coalesce(call["arguments"], lit(""))
        ref_ids = array_distinct(
            regexp_extract_all(arguments, lit(_REFERENCE_PATTERN), 1)
        )
        ref_positions = transform(
            ref_ids, lambda ref: array_position("tool_calls.id", ref)
        )
        return struct(
            call.alias("call"),
            (position + 1).cast("long").alias("position"),
            array_remove(ref_positions, 0).alias("waits_for"),
            array_except(ref_ids, "tool_calls.id").alias("earlier_needs"),
        )

    rank = array_position("sorted", col("position"))
    step = 2 * when(rank > 0, rank).otherwise(size("sorted") + col("position")) - 1
    calls = (
        messages.filter(size("tool_calls") > 0)
        .transform(
            with_costly_columns, calls=transform("tool_calls", with_dependencies)
        )
        .transform(with_costly_columns, sorted=_topological_order(col("calls")))
        .select("conv_id", "turn", "message_key", "sorted", inline("calls"))
        .withColumns(
            {"step": step.cast("int"), "is_cyclic": rank == 0, "tool": col("call.name")}
        )
    )
    return _with_join_key(calls, col("call.id")).drop("sorted", "position", "waits_for")


def _topological_order(calls: Column) -> Column:
    """Sort call positions by Kahn's algorithm, omitting calls in or downstream of a cycle."""

    def add_layer(visited: Column, _: Column) -> Column:
        ready = F.filter(
            calls, lambda call: size(array_except(call["waits_for"], visited)) == 0
        )
        is_complete = size(visited) == size(calls)
        return when(is_complete, visited).otherwise(
            array_union(visited, ready["position"])
        )

    return aggregate(calls, array().cast("array<bigint>"), add_layer)


def _find_first_occurrences(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call (``owner``) and first result (``answer``) for each id."""
    occurrences = [
        calls.select("link", struct("place", "tool").alias("owner")),
        results.select("link", col("place").alias("answer")),
    ]
    with_id = union_all(occurrences).filter(isnotnull("link.call_id"))
    return with_id.groupBy("link").agg(
        F.min("owner").alias("owner"), F.min("answer").alias("answer")
    )


def _build_hash_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Create the build side of a hash join: broadcast if small, otherwise salted and shuffled."""
    return Lookup(df, keys, strategy="shuffle_hash")


def _left_join_lookup(lookup: Lookup, df: DataFrame) -> DataFrame:
    return lookup.join(df, "left", spread_by="place")


def _find_unresolved_references(calls: DataFrame, id_lookup: Lookup) -> DataFrame:
    """Return the calls that reference an id not defined by any earlier call."""
    references = calls.withColumnRenamed("link", "own").withColumn(
        "id", explode("earlier_needs")
    )
    return (
        _left_join_lookup(
            id_lookup,
            references.withColumn("link", col("own").withField("call_id", col("id"))),
        )
        .filter(isnull("owner") | (col("owner.place") > col("place")))
        .groupBy(col("own").alias("link"), "place")
        .agg(lit(True).alias("is_unresolved"))
    )


def _build_call_events(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    parsed_calls = with_costly_columns(calls, parsed=try_parse_json("call.arguments"))
    problems = {
        "missing_id": isnull("call_id"),
        "duplicate_id": col("owner.place") != col("place"),
        "no_result": isnull("answer") | (col("owner.place") != col("place")),
        "cyclic": col("is_cyclic"),
        "unresolved_reference": col("is_unresolved"),
        "unknown_tool": isnull("tool") | ~col("tool").isin(list(tools)),
        "malformed_arguments": isnull("parsed"),
    }
    violations = [
        when(col("tool") == name, find_schema_violations(col("parsed"), schema))
        for name, schema in tools.items()
    ]
    raw = when(isnull("parsed"), col("call.arguments"))
    events = _event(
        parsed_calls,
        "call",
        problems,
        arguments="parsed",
        id="call_id",
        name="tool",
        raw_arguments=raw,
    )
    return events.withColumn(
        "problems", concat("problems", coalesce(*violations, array()))
    )


def _build_result_events(results: DataFrame) -> DataFrame:
    is_first = col("answer") == col("place")
    call_position = col("owner.place")
    after_call = call_position.withField("step", call_position["step"] + 1)
    position = when(is_first & call_position.isNotNull(), after_call).otherwise(
        col("place")
    )
    problems = {
        "no_call": call_position.isNull(),
        "duplicate_result": ~is_first,
        "early_result": col("place.turn") < call_position["turn"],
    }
    order_columns = {name: position[name] for name in EVENT_ORDER_COLUMNS}
    reordered = results.withColumns({**order_columns, "tool": col("owner.tool")})
    return _event(
        reordered, "result", problems, content="text", id="call_id", name="tool"
    )


def _event(
    df: DataFrame, kind: str, problems: Mapping[str, Column], **fields: Column | str
) -> DataFrame:
    fields = {**fields, "type": lit(kind)}
    record = named_struct(
        *(part for key in sorted(fields) for part in (lit(key), fields[key]))
    )
    serialized = to_json(record, {"ignoreNullFields": "true"})
    return df.withColumns(
        {
            "kind": lit(kind),
            "problems": true_condition_names(problems),
            "json": serialized,
        }
    )
