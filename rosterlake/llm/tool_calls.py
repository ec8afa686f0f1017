"""Link tool calls to their results, order them by dependency and validate their arguments.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``, plus two optional columns:

* ``tool_calls``: a JSON array of objects with ``id``, ``name``, ``arguments`` (an object or a
  JSON-encoded string) and optionally ``depends_on``, the ids of calls that must finish first.
* ``tool_call_id``: for a message with role ``tool``, the id of the call it responds to.

Call ids are scoped to a conversation. This module uses only built-in Spark functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.json_schema import find_schema_violations
from rosterlake.operators.joins import is_broadcastable, join_salted, prefilter_by_keys
from rosterlake.sources.workspace import store

IS_TOOL_RESULT = "role <=> 'tool'"

_CALL_TYPE = (
    "STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>"
)
_CALL_KEY = ["conv_id", "call_id"]
_LOCATION_COLUMNS = ("conv_id", "turn", "call_id")


class LinkedCalls(NamedTuple):
    """Linked tool calls and results, as DataFrames that each need at most one join to evaluate.

    Every DataFrame has ``conv_id``, ``turn``, ``call_id`` and an array of ``problems``.

    Attributes:
        calls: Each call's ``name``, ``arguments`` (a variant), ``depends_on`` and execution
            ``step`` within its message. The step is null if a dependency cycle blocks the call.
        answers: Each call's ``step`` and its earliest ``result`` (``turn`` and ``text``), if any.
        stray_results: The ``text`` of orphan results and of any results after a call's first.
        unmet: Calls with a dependency that is in neither the same message nor an earlier turn.
    """

    calls: DataFrame
    answers: DataFrame
    stray_results: DataFrame
    unmet: DataFrame


def normalise_messages(messages: DataFrame) -> DataFrame:
    """Select the six message columns, filling missing optional columns with null."""
    optional_columns = (
        name if name in messages.columns else f"string(NULL) AS {name}"
        for name in ("tool_calls", "tool_call_id")
    )
    return messages.selectExpr("conv_id", "turn", "role", "text", *optional_columns)


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> LinkedCalls:
    """Join calls to results by id and validate them against ``tools`` (``name``, ``parameters``).

    Invalid rows are flagged rather than dropped, and identical messages are deduplicated. Null
    ids never match. A tool without a parseable schema accepts any arguments; if a name has
    several schemas, the lexicographically smallest is used. The problem codes are
    ``malformed_calls``, ``missing_id``, ``repeated_id``, ``unknown_tool``, ``malformed_arguments``,
    those from ``json_schema``, ``dependency_cycle``, ``unmet_dependency``, ``missing_result``,
    ``result_before_call``, ``result_without_call`` and ``repeated_result``.
    """
    messages = normalise_messages(messages)
    calls = store(_validate_calls(_explode_calls(messages), tools))
    results = messages.filter(IS_TOOL_RESULT).selectExpr(
        "conv_id", "turn", "tool_call_id AS call_id", "text"
    )
    call_index = _build_call_index(calls, results)
    return LinkedCalls(
        calls.select(
            *_LOCATION_COLUMNS, "name", "arguments", "depends_on", "step", "problems"
        ),
        _match_calls_to_results(calls, call_index),
        _find_orphan_and_duplicate_results(results, call_index),
        _find_unmet_dependencies(calls, call_index),
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call. An unparseable list yields one call with its text as arguments."""
    call_lists = (
        messages.filter("trim(tool_calls) NOT IN ('', 'null')")
        .select("conv_id", "turn", "tool_calls")
        .distinct()
        .withColumn("calls", F.from_json("tool_calls", f"ARRAY<{_CALL_TYPE}>"))
    )
    exploded = call_lists.select(
        "*", F.inline_outer(_sort_calls_topologically(F.col("calls")))
    )
    return exploded.filter("calls IS NULL OR size(calls) > 0").selectExpr(
        "conv_id",
        "turn",
        "call.id AS call_id",
        "call.name",
        "if(calls IS NULL, tool_calls, ifnull(call.arguments, '{}')) AS written",
        "array_sort(array_distinct(array_compact(ifnull(call.depends_on, array())))) AS depends_on",
        "array_except(array_compact(call.depends_on), calls.id) AS earlier_calls",
        "step",
        "calls IS NOT NULL AS readable",
    )


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm into an array of (``step``, ``call``).

    Each step schedules the calls with no pending dependencies. Any calls left at the end are
    blocked by a cycle and get a null step.
    """

    def with_step(batch: Column, step: Column) -> Column:
        return F.transform(
            batch, lambda call: F.struct(step.alias("step"), call.alias("call"))
        )

    def schedule_ready_calls(state: Column, step: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], state["pending"]["id"]
            ).eqNullSafe(True)

        ready = with_step(
            F.filter(state["pending"], lambda call: ~is_blocked(call)), step
        )
        pending = F.filter(state["pending"], is_blocked)
        return F.struct(
            pending.alias("pending"), F.concat(state["placed"], ready).alias("placed")
        )

    empty_schedule = F.array().cast(f"ARRAY<STRUCT<step: INT, call: {_CALL_TYPE}>>")
    return F.aggregate(
        F.sequence(F.lit(0), F.array_size(calls) - 1),
        F.struct(calls.alias("pending"), empty_schedule.alias("placed")),
        schedule_ready_calls,
        lambda acc: F.concat(
            acc["placed"], with_step(acc["pending"], F.lit(None).cast("int"))
        ),
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Parse ``arguments`` and list the ``problems`` found by checking each call in isolation."""
    schemas = store(
        tools.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.expr("ifnull(min(parameters), '{}') AS parameters"))
    )
    parsed = join_salted(calls, schemas, ["name"], "left").withColumns(
        {
            "parsed": F.try_parse_json("written"),
            "schema": F.try_parse_json("parameters"),
        }
    )
    errors = F.when(
        F.isnotnull("parsed"), find_schema_violations(F.col("parsed"), F.col("schema"))
    )
    basic_problems = _named(
        missing_id="call_id IS NULL",
        dependency_cycle="step IS NULL",
        unknown_tool="parameters IS NULL",
        malformed_arguments="parsed IS NULL",
    )
    problems = F.when(
        F.col("readable"), F.concat(basic_problems, F.coalesce(errors, F.array()))
    )
    return parsed.withColumns(
        {
            "problems": problems.otherwise(F.array(F.lit("malformed_calls"))),
            "arguments": F.expr("ifnull(parsed, CAST(written AS VARIANT))"),
        }
    ).drop("written", "parsed", "schema", "parameters")


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate calls and results to one row per id, for use as the build side of hash joins."""
    events = calls.selectExpr(
        *_CALL_KEY, "true AS is_call", "turn AS called_at"
    ).unionByName(
        results.selectExpr(*_CALL_KEY, "struct(turn, text) AS result"),
        allowMissingColumns=True,
    )
    return store(
        events.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(
            F.count("is_call").alias("n_calls"),
            F.count("result").alias("n_results"),
            F.min("called_at").alias("called_at"),
            F.min("result").alias("result"),
        )
    )


def _hash_join(
    df: DataFrame, index: DataFrame, how: str, condition: str = "true"
) -> DataFrame:
    build_side = index if is_broadcastable(index) else index.hint("shuffle_hash")
    return join_salted(df, build_side, _CALL_KEY, how, condition)


def _match_calls_to_results(calls: DataFrame, index: DataFrame) -> DataFrame:
    """Join each call to its earliest result, pruning arguments to keep them out of the shuffle."""
    problems = _named(
        repeated_id="n_calls > 1",
        missing_result="result IS NULL",
        result_before_call="result.turn < turn",
    )
    linked = _hash_join(
        calls.filter("readable").select(*_LOCATION_COLUMNS, "step"), index, "left"
    )
    return linked.select(
        *_LOCATION_COLUMNS, "step", "result", problems.alias("problems")
    )


def _find_orphan_and_duplicate_results(
    results: DataFrame, index: DataFrame
) -> DataFrame:
    """Return orphan and duplicate results, joining only ids with no call or multiple results."""
    flagged_ids = store(index.filter("n_calls = 0 OR n_results > 1"))
    extra = _hash_join(
        results, flagged_ids, "inner", "n_calls = 0 OR struct(turn, text) <> result"
    )
    problem_expr = "if(n_calls > 0, 'repeated_result', 'result_without_call')"
    return (
        extra.unionByName(results.filter("call_id IS NULL"), allowMissingColumns=True)
        .selectExpr(*_LOCATION_COLUMNS, "text", f"array({problem_expr}) AS problems")
        .distinct()
    )


def _find_unmet_dependencies(calls: DataFrame, index: DataFrame) -> DataFrame:
    dependencies = store(
        calls.selectExpr(
            "conv_id", "turn", "call_id AS waiting", "explode(earlier_calls) AS call_id"
        )
    )
    filtered_index = prefilter_by_keys(index, dependencies, _CALL_KEY)
    return _hash_join(
        dependencies, filtered_index, "left_anti", "called_at < turn"
    ).selectExpr(
        "conv_id", "turn", "waiting AS call_id", "array('unmet_dependency') AS problems"
    )


def _named(**conditions: str) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    names = (F.when(F.expr(condition), name) for name, condition in conditions.items())
    return F.array_compact(F.array(*names))
