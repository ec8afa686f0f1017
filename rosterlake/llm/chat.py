"""Serialise tool-use conversations as canonical JSON using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.tool_calls import (
    IS_TOOL_RESULT,
    LinkedCalls,
    link_tool_calls,
    normalise_messages,
)
from rosterlake.operators.keyed import union_all

TURNS_PER_PART = 512

_TEXT_STEP, _LAST_STEP = -1, 2**31 - 1


def format_conversations(
    messages: DataFrame, tools: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Serialise each conversation as compact ``{"messages":[...]}`` JSON with sorted keys.

    See ``tool_calls`` for the input format. Messages are ordered by turn. Within a turn, text
    comes first, followed by each step's parallel calls and their results, so every call appears
    after the results it depends on. Ties are broken by content and exact duplicates are removed.
    Null texts and roles are preserved.

    Returns ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls``, the sorted ``problems``
    and a ``valid`` flag. To bound row size, conversations are split into parts of
    ``turns_per_part`` turns, and a message with no conversation ID or turn gets its own row, with
    a null part and the problem ``unplaced``.
    """
    messages = normalise_messages(messages)
    parts = (
        _build_message_entries(messages, link_tool_calls(messages, tools))
        .withColumn(
            "part", F.expr(f"if(conv_id IS NULL, NULL, turn DIV {turns_per_part:d})")
        )
        .filter("part IS NOT NULL OR entry IS NOT NULL")
        .groupBy("conv_id", "part", F.expr("if(part IS NULL, entry, NULL)"))
        .agg(
            F.array_sort(F.collect_set("entry")).alias("entries"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
                "found"
            ),
        )
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        """concat('{"messages":[', array_join(entries.json, ','), ']}') AS json""",
        "size(entries) AS n_messages",
        "size(filter(entries.kind, kind -> kind = 'call')) AS n_calls",
        "if(part IS NULL, array('unplaced'), found) AS problems",
        "part IS NOT NULL AND size(found) = 0 AS valid",
    )


def _build_message_entries(messages: DataFrame, linked: LinkedCalls) -> DataFrame:
    """Return a sortable ``entry`` struct for each output message, along with any ``problems``."""
    is_call_only = (
        "text IS NULL AND trim(ifnull(tool_calls, '')) NOT IN ('', 'null', '[]')"
    )
    texts = messages.filter(f"NOT ({IS_TOOL_RESULT} OR {is_call_only})")
    texts = texts.selectExpr("*", "string(NULL) AS call_id", "array() AS problems")
    calls, results = (
        df.fillna(_LAST_STEP, "step") for df in (linked.calls, linked.answers)
    )
    call_json = _to_sorted_json(
        arguments="arguments",
        depends_on="depends_on",
        id="call_id",
        name="name",
        role="'tool_call'",
    )

    def to_result_json(text_col: str) -> Column:
        return _to_sorted_json(content=text_col, role="'tool'", tool_call_id="call_id")

    result_entry = F.when(
        F.isnotnull("result"),
        _build_entry("step", "result", "call_id", to_result_json("result.text")),
    )
    sources = (
        (
            texts,
            _build_entry(
                _TEXT_STEP,
                "text",
                "call_id",
                _to_sorted_json(content="text", role="role"),
            ),
        ),
        (calls, _build_entry("step", "call", "call_id", call_json)),
        (results, result_entry),
        (
            linked.stray_results,
            _build_entry(_LAST_STEP, "stray", "call_id", to_result_json("text")),
        ),
        (linked.unmet, F.lit(None)),
    )
    problems = F.expr(
        "transform(problems, one -> concat_ws(': ', call_id, one)) AS problems"
    )
    return union_all(
        df.select("conv_id", "turn", entry.alias("entry"), problems)
        for df, entry in sources
    )


def _build_entry(step: int | str, kind: str, call_id: str, json: Column) -> Column:
    sort_keys = (
        "turn",
        f"{step} AS step",
        f"'{kind}' AS kind",
        f"string({call_id}) AS call_id",
    )
    return F.struct(*map(F.expr, sort_keys), json.alias("json"))


def _to_sorted_json(**fields: str) -> Column:
    sorted_fields = (
        F.expr(value).alias(name) for name, value in sorted(fields.items())
    )
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "false"})
