"""Format tool-calling conversations as canonical JSON using only DataFrame functions.

A message can contain multiple `tool_calls`, each of which can depend on other calls by id. A
message with the role `tool` holds the result of the call identified by its `tool_call_id`, and can
arrive at any later turn. Formatting sorts the calls of a turn topologically, places each result
directly after its call, and reports validation problems for both.

Calls and results are matched with hash joins on conversation and call id, and transcripts are split
into sections with a bounded number of events, so no task has to hold an entire conversation.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.llm.frames import with_running_sums, salted_join
from changewake.llm.json_schema import find_schema_violations
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import materialize

MESSAGE_SCHEMA = """conv_id bigint, turn bigint, role string, text string, tool_call_id string,
    tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>"""
# Position in a transcript: the turn, a message hash to break ties, and the step within the message.
_POSITION_COLUMNS = ("turn", "message", "step")
_EVENT_COLUMNS = ("conv_id", *_POSITION_COLUMNS, "kind", "call_id", "problems", "json")


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Match tool calls to their results and return one event per message, call and result.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments.

    Each event has a `conv_id`, a position (`turn`, `message`, `step`), `kind`, `call_id`,
    `problems`, and compact `json` with sorted keys and null fields omitted. Invalid events are
    flagged, never dropped. Call problems are `missing_id`, `repeated_id`, `unknown_tool`,
    `missing_result`, `malformed_arguments`, `cyclic_dependency`, `unknown_dependency` (no such
    earlier call) and any schema violations. Result problems are `orphan_result`, `early_result`
    and `repeated_result`.

    Rows are deduplicated, and messages in the same turn are ordered by content hash. Rows with a
    null `conv_id` form a single conversation, and null turns sort first. Text is never truncated.
    Columns not in `MESSAGE_SCHEMA` are ignored, and empty input produces empty output.
    """
    content_cols = ["role", "text", "tool_call_id", "tool_calls"]
    deduplicated = materialize(
        messages.select("conv_id", "turn", *content_cols).distinct()
    ).rows
    hashed = deduplicated.withColumn(
        "message", F.xxhash64(F.to_json(F.struct(*content_cols)))
    )
    chat_messages = hashed.filter("NOT role <=> 'tool'")
    tool_messages = hashed.filter("role = 'tool'")

    calls = materialize(_extract_calls(chat_messages, tool_schemas))
    results = materialize(
        tool_messages.select(
            "conv_id",
            F.struct("turn", "message", F.lit(0).alias("step")).alias("place"),
            F.col("tool_call_id").alias("call_id"),
            _call_join_key("tool_call_id"),
            _to_json_object(content="text", role="role", tool_call_id="tool_call_id"),
        )
    )
    # Aggregate each side to one row per join key first, so duplicate ids cannot fan out the join.
    first_calls = calls.rows.groupBy("link").agg(F.min("place").alias("first_call"))
    first_results = results.rows.groupBy("link").agg(
        F.min("place").alias("first_result")
    )
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "link", "full")
    ).rows

    def join_links(events: DataFrame, row_count: int | None = None) -> DataFrame:
        return salted_join(
            events, links.hint("shuffle_hash"), ["link"], "place", "left", row_count
        )

    dependencies = calls.rows.select(
        "conv_id", "place", F.explode("outside").alias("needed")
    )
    calls_with_unmet_deps = (
        join_links(dependencies.select("conv_id", "place", _call_join_key("needed")))
        .filter("first_call IS NULL OR first_call > place")
        .select(
            F.struct("conv_id", "place").alias("caller"), F.lit(True).alias("unmet")
        )
        .distinct()
    )
    call_problems = _build_problem_array(
        missing_id="call_id IS NULL",
        repeated_id="first_call != place",
        missing_result="first_result IS NULL",
        unknown_dependency="unmet",
    )
    call_events = (
        join_links(calls.rows, calls.size)
        .withColumn("caller", F.struct("conv_id", "place"))
        .join(calls_with_unmet_deps, "caller", "left")
        .withColumn("problems", F.concat(call_problems, "problems"))
        .select("*", "place.*", F.lit("call").alias("kind"))
    )
    # Move only the first result of each call, so duplicate results cannot skew a single part.
    should_move = F.expr("first_call IS NOT NULL AND first_result = place")
    position_after_call = F.col("first_call").withField(
        "step", F.col("first_call.step") + 1
    )
    result_events = join_links(results.rows, results.size).withColumns(
        {
            "kind": F.lit("result"),
            "moved": F.when(should_move, position_after_call).otherwise(F.col("place")),
            "problems": _build_problem_array(
                orphan_result="first_call IS NULL",
                early_result="place.turn < first_call.turn",
                repeated_result="first_result != place",
            ),
        }
    )
    message_events = chat_messages.withColumns(
        {
            "step": F.lit(0),
            "kind": F.lit("message"),
            "call_id": F.lit(None).cast("string"),
            "problems": _build_problem_array(missing_role="role IS NULL"),
            "json": _to_json_object(content="text", role="role"),
        }
    )
    return (
        message_events.select(*_EVENT_COLUMNS)
        .union(call_events.select(*_EVENT_COLUMNS))
        .union(result_events.select("*", "moved.*").select(*_EVENT_COLUMNS))
    )


def build_transcripts(
    events: DataFrame, part_turns: int = 256, section_events: int = 4096
) -> DataFrame:
    """Aggregate events into `json`, counts and `problems` per conversation, `part` and `section`.

    A part spans `part_turns` turns and normally has a single section, numbered 0. A part with more
    than `section_events` events overflows into sections 1, 2 and so on, for example when many
    messages have a null `conv_id` or `turn`.
    """
    parts = events.select(*_EVENT_COLUMNS, F.expr(f"turn div {part_turns} AS part"))
    sections = _with_section(parts, section_events)
    sorted_json = (
        f"sort_array(collect_list(struct({', '.join(_POSITION_COLUMNS)}, json))).json"
    )
    return sections.groupBy("conv_id", "part", "section").agg(
        F.expr("count_if(kind = 'message') AS messages"),
        F.expr("count_if(kind = 'call') AS calls"),
        F.expr("count_if(kind = 'result') AS results"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(problems)))) AS problems"
        ),
        F.expr(
            f"""concat('{{"messages":[', array_join({sorted_json}, ','), ']}}') AS json"""
        ),
    )


def _with_section(events: DataFrame, max_events: int) -> DataFrame:
    """Add a `section` column, ranking events only in parts that exceed `max_events`."""
    keyed = events.withColumn("part_key", F.to_json(F.struct("conv_id", "part")))
    oversized = materialize(
        keyed.groupBy("part_key").count().filter(F.col("count") > max_events)
    )
    if not oversized.size:
        return events.selectExpr("*", "0L AS section")
    offsets = with_running_sums(oversized.rows, ["part_key"], start="count")
    joined = lookup_join(
        keyed, offsets, ["part_key"], "message", "left", table_size=oversized.size
    )
    ranked = with_running_sums(
        joined.filter("start IS NOT NULL"), ["part_key", *_POSITION_COLUMNS], rank="1"
    )
    unsplit = joined.filter("start IS NULL").selectExpr(
        *events.columns, "0L AS section"
    )
    return unsplit.union(
        ranked.selectExpr(*events.columns, f"(rank - start) div {max_events}")
    )


def _extract_calls(
    chat_messages: DataFrame, tool_schemas: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Explode messages into one row per tool call.

    Each row has the call's position (`place`), its dependencies outside the message (`outside`),
    and the `problems` that can be detected from the message alone.
    """
    dependency_ids = "array_compact(coalesce(call.depends_on, array()))"
    nodes = f"""transform(tool_calls, (call, number) -> named_struct(
        'number', number, 'id', call.id, 'needs', array_intersect({dependency_ids}, tool_calls.id)))"""
    # Kahn's algorithm, level by level: each pass emits the calls with no pending dependencies.
    is_blocked = "coalesce(arrays_overlap(node.needs, state.waiting.id), false)"
    topological_sort = f"""aggregate(nodes,
        named_struct('done', slice(nodes.number, 1, 0), 'waiting', nodes),
        (state, _) -> if(size(state.waiting) = 0, state, named_struct(
            'done', concat(state.done, filter(state.waiting, node -> NOT {is_blocked}).number),
            'waiting', filter(state.waiting, node -> {is_blocked}))))"""
    calls = (
        chat_messages.filter("size(tool_calls) > 0")
        .withColumn("nodes", F.expr(nodes))
        .withColumn("sorted", F.expr(topological_sort))
        .selectExpr(
            "conv_id",
            "turn",
            "message",
            """posexplode(transform(concat(sorted.done, sorted.waiting.number), (number, rank) ->
                named_struct('call', tool_calls[number], 'inside', nodes[number].needs,
                    'cyclic', rank >= size(sorted.done)))) AS (rank, made)""",
        )
        .select(
            "*", "made.*", F.try_parse_json("made.call.arguments").alias("arguments")
        )
    )
    schema_violations = F.array(F.lit("unknown_tool"))
    if tool_schemas:
        violations_by_tool = (
            F.when(
                F.col("call.name") == name,
                find_schema_violations(F.col("arguments"), schema),
            )
            for name, schema in tool_schemas.items()
        )
        schema_violations = F.coalesce(*violations_by_tool, schema_violations)
    call_problems = _build_problem_array(
        malformed_arguments="arguments IS NULL", cyclic_dependency="cyclic"
    )
    return calls.select(
        "conv_id",
        F.expr("struct(turn, message, 2 * rank + 1 AS step) AS place"),
        F.col("call.id").alias("call_id"),
        _call_join_key("call.id"),
        F.expr(f"array_except({dependency_ids}, inside) AS outside"),
        F.concat(call_problems, schema_violations).alias("problems"),
        _to_json_object(
            arguments="coalesce(arguments, CAST(call.arguments AS variant))",
            depends_on=f"nullif(sort_array(array_distinct({dependency_ids})), array())",
            id="call.id",
            name="call.name",
            role="'tool_call'",
        ),
    )


def _call_join_key(call_id_col: str) -> Column:
    """Build a join key from the conversation and call ids. A null call id never matches."""
    return F.expr(f"concat(coalesce(string(conv_id), ''), ':', {call_id_col}) AS link")


def _to_json_object(**field_exprs: str) -> Column:
    fields = (F.expr(field_exprs[name]).alias(name) for name in sorted(field_exprs))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("json")


def _build_problem_array(**conditions: str) -> Column:
    problems = (
        F.when(F.expr(condition), name) for name, condition in conditions.items()
    )
    return F.array_compact(F.array(*problems))
