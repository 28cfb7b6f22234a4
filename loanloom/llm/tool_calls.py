"""Convert chat logs with tool calls into canonical JSON training records.

Logs store calls and results in arrival order. Each result is hash-joined to its call by id, each
message's calls are topologically sorted by the results their arguments reference, and the results
are placed after that message in the same order. Arguments are validated against the tools' JSON
Schemas. Invalid data is never dropped: each record lists its validation problems for downstream
filtering.

Matching and ordering run on narrow rows; message text is shuffled only once, to assemble the
records. Record length is bounded, and conversations that span several records are ranked across
range partitions, so no task has to hold all of a long conversation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanloom.functions.sql_text import named_columns
from loanloom.llm import tool_arguments
from loanloom.llm.batches import batch_udf, python_values
from loanloom.llm.corpus import checkpoint
from loanloom.llm.tool_arguments import canonical_json
from loanloom.operators.ordered import apply_by_group_size, running_totals
from loanloom.operators.skew import HotKeys, join_summary

_CALL_FIELDS = ("id", "name", "arguments")
_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
_DEPENDENCIES_SCHEMA = "array<struct<id: string, needs: array<string>>>"
_RECORD_SCHEMA = (
    "struct<n_calls: long, n_linked: long, problems: array<string>, json: string>"
)
_MAX_TURN = 2**63 - 1
_MESSAGE_KEY = ["conversation", "turn", "digest"]
_CALL_JOIN_KEY = ["conversation", "id", "use"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], messages_per_record: int = 1000
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with its ``json``, ``problems`` and counts.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls``, an array of ``id``, ``name`` and ``arguments`` (JSON text), and
    ``tool_call_id``, which marks a message as the result of that call. ``tools`` maps tool names to
    argument schemas. Conversations longer than ``messages_per_record`` are split into parts
    numbered from 0.

    If a conversation reuses a call id, the n-th result is matched to the n-th call. Unmatched
    results keep their original turn. Problems are formatted as ``<call id>: <problem>``, where the
    problem is ``unknown_tool``, ``invalid_json``, a schema violation, ``cycle``,
    ``unknown_dependency``, ``missing_id``, ``missing_result`` or ``orphan_result``.

    Input rows are deduplicated. Ties on turn are broken by content hash, and null turns sort last.
    Rows with a null ``conv_id`` form one conversation, and a null role or text is serialised as
    null. Texts are not truncated. Empty input produces empty output, and other columns are ignored.
    """
    if messages_per_record < 1:
        raise ValueError("a record holds at least one message")
    for schema in tools.values():
        tool_arguments.require_supported_schema(schema)
    keyed_messages = _identified(messages)
    calls = _extract_dependencies(F.col("calls")).alias("calls")
    metadata = checkpoint(
        keyed_messages.select(*_MESSAGE_KEY, "tool_call_id", calls).distinct()
    )
    match_info = _match_results_to_calls(metadata)
    message_expr = "struct(turn, digest, role, text, tool_call_id, calls)"
    message_rows = keyed_messages.select(
        *_MESSAGE_KEY, "conv_id", *named_columns(message=message_expr)
    )
    match_rows = match_info.select(
        *_MESSAGE_KEY, *named_columns(note="struct(turn, digest, place, problem)")
    )
    combined = message_rows.unionByName(match_rows, allowMissingColumns=True)
    return (
        join_summary(
            combined,
            _assign_overflow_parts(metadata, match_info, messages_per_record),
            _MESSAGE_KEY,
            "left",
        )
        .fillna(0, "part")
        .groupBy("conversation", "part")
        .agg(
            *named_columns(
                conv_id="max(conv_id)",
                messages="collect_set(message)",
                notes="collect_list(note)",
            )
        )
        .withColumn("record", _build_record(F.col("messages"), F.col("notes"), tools))
        .select(
            "conv_id",
            "part",
            *named_columns(n_messages="bigint(size(messages))"),
            "record.*",
        )
    )


def validate_calls(calls: list[Mapping], tools: Mapping[str, Mapping]) -> list[dict]:
    """Validate and topologically sort a message's calls; ``needs`` lists external dependency ids.

    Calls whose dependencies are resolved keep their input order. Calls that are in a cycle, or
    depend on one, come last.
    """
    validated = [_validate_call(call, tools) for call in calls]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(validated)))
    }
    in_degree = [0] * len(validated)
    dependents = [[] for _ in validated]
    for index, call in enumerate(validated):
        for dependency in filter(index_by_id.__contains__, call["needs"]):
            in_degree[index] += 1
            dependents[index_by_id[dependency]].append(index)
        call["needs"] = [
            dependency for dependency in call["needs"] if dependency not in index_by_id
        ]

    ready = [index for index, n in enumerate(in_degree) if not n]
    ordered = []
    while ready:
        index = heapq.heappop(ready)
        ordered.append(validated[index])
        for dependent in dependents[index]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    unresolved = [call for call, n in zip(validated, in_degree) if n]
    return ordered + [
        call | {"problems": [*call["problems"], "cycle"]} for call in unresolved
    ]


def _validate_call(call: Mapping, tools: Mapping[str, Mapping]) -> dict:
    checks = {
        "missing_id": call["id"] is None,
        "unknown_tool": call["name"] not in tools,
    }
    problems = [problem for problem, failed in checks.items() if failed]
    try:
        arguments = tool_arguments.parse(call["arguments"])
    except ValueError:
        arguments = call["arguments"]
        problems.append("invalid_json")
    else:
        problems += tool_arguments.violations(arguments, tools.get(call["name"], True))
    return {
        "id": call["id"],
        "name": call["name"],
        "arguments": arguments,
        "needs": sorted(set(tool_arguments.find_references(arguments))),
        "problems": problems,
    }


def _identified(messages: DataFrame) -> DataFrame:
    """Normalise messages to a common schema and add the non-null ``_MESSAGE_KEY`` columns."""
    calls_expr = "NULL"
    if dict(messages.dtypes).get("tool_calls", "").startswith("array<struct"):
        call_struct = "struct(string(c.id), string(c.name), string(c.arguments))"
        calls_expr = f"transform(array_compact(tool_calls), c -> {call_struct})"
    call_id_expr = "tool_call_id" if "tool_call_id" in messages.columns else "NULL"
    normalised = messages.select(
        "conv_id",
        *named_columns(
            conversation="coalesce(concat('#', string(conv_id)), '')",
            turn=f"coalesce(bigint(turn), {_MAX_TURN})",
            role="make_valid_utf8(string(role))",
            text="make_valid_utf8(string(text))",
            tool_call_id=f"string({call_id_expr})",
            calls=f"coalesce(CAST({calls_expr} AS {_CALLS_SCHEMA}), array())",
        ),
    )
    # xxhash64 skips nulls, so include null flags in the hash input.
    call_null_flags = "transform(calls, c -> array(isnull(c.id), isnull(c.name), isnull(c.arguments)))"
    null_flags = f"isnull(role), isnull(text), isnull(tool_call_id), size(calls), {call_null_flags}"
    return normalised.select(
        "*",
        *named_columns(
            digest=f"xxhash64({null_flags}, role, text, tool_call_id, calls)"
        ),
    )


def _match_results_to_calls(metadata: DataFrame) -> DataFrame:
    """Return rows keyed by message with the matched call's position (``place``) or a ``problem``."""
    occurrences = metadata.selectExpr(
        *_MESSAGE_KEY,
        """inline(concat(
            transform(calls, (c, slot) -> struct(c.id AS id, true AS is_call, slot AS slot)),
            array(struct(tool_call_id AS id, false AS is_call, -1 AS slot))))""",
    ).where("id IS NOT NULL")

    def number_occurrences(df: DataFrame, sliced: bool) -> DataFrame:
        order_by = ["turn", "digest", "slot"]
        partition_by = ["conversation", "id", "is_call"]
        running_counts = running_totals(
            df, order_by, {"use": "1"}, partition_by, sliced
        )
        return running_counts.selectExpr(*df.columns, "use_running AS use")

    # Numbering each id's occurrences makes the join key unique on both sides, which prevents skew.
    numbered = checkpoint(
        apply_by_group_size(occurrences, "conversation", number_occurrences)
    )
    calls, results = (
        numbered.where(condition).select(
            *_CALL_JOIN_KEY, *named_columns(**{name: "struct(turn, digest, slot)"})
        )
        for name, condition in (("call", "is_call"), ("result", "NOT is_call"))
    )
    matches = calls.join(
        results.hint("shuffle_hash"), _CALL_JOIN_KEY, "full"
    ).selectExpr(
        "conversation",
        "coalesce(result, call).turn AS turn",
        "coalesce(result, call).digest AS digest",
        "if(result IS NULL, NULL, call) AS place",
        """CASE WHEN call IS NULL THEN concat(id, ': orphan_result')
            WHEN result IS NULL THEN concat(id, ': missing_result') END AS problem""",
    )

    dependencies = metadata.selectExpr(*_MESSAGE_KEY, "inline(calls)").selectExpr(
        *_MESSAGE_KEY, "id AS asker", "explode(needs) AS id"
    )
    first_calls = calls.where("use = 1").selectExpr(
        "conversation", "id", "call.turn AS made_at"
    )
    unknown_dependencies = (
        HotKeys.find(dependencies, "conversation", "id")
        .join(dependencies, first_calls, "left", spread_by=["turn", "digest"])
        .where("made_at IS NULL OR made_at >= turn")
        .selectExpr(
            *_MESSAGE_KEY, "concat_ws(': ', asker, 'unknown_dependency') AS problem"
        )
    )
    return checkpoint(
        matches.unionByName(unknown_dependencies, allowMissingColumns=True)
    )


def _assign_overflow_parts(
    metadata: DataFrame, match_info: DataFrame, messages_per_record: int
) -> DataFrame:
    """Return the key and ``part`` of each message that overflows its conversation's first record."""
    sizes = metadata.groupBy("conversation").agg(*named_columns(n="count(*)"))
    oversized = checkpoint(
        sizes.where(f"n > {messages_per_record}").select("conversation")
    )
    positions = match_info.select(*_MESSAGE_KEY, "place").unionByName(
        metadata.select(*_MESSAGE_KEY), allowMissingColumns=True
    )
    sort_keys = (
        join_summary(
            positions, oversized, ["conversation"], spread_by=["turn", "digest"]
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(
            *named_columns(
                place="coalesce(min(place), struct(turn, digest, -1 AS slot))"
            )
        )
    )
    order_by = ["place", "turn", "digest"]
    ranked = running_totals(sort_keys, order_by, {"position": "1"}, ["conversation"])
    part_expr = f"(position_running - 1) div {messages_per_record}"
    return checkpoint(
        ranked.select(*_MESSAGE_KEY, *named_columns(part=part_expr)).where("part > 0")
    )


def _extract_dependencies(calls: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_DEPENDENCIES_SCHEMA))

    @batch_udf(_DEPENDENCIES_SCHEMA)
    def sort_topologically(batch: pa.Array) -> pa.Array:
        ordered = [
            call_list and validate_calls(call_list, {})
            for call_list in python_values(batch)
        ]
        return pa.array(ordered, arrow_type)

    return sort_topologically(calls)


def _build_record(
    messages: Column, match_info: Column, tools: Mapping[str, Mapping]
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_RECORD_SCHEMA))

    @batch_udf(_RECORD_SCHEMA)
    def serialise(messages: pa.Array, match_info: pa.Array) -> pa.Array:
        records = zip(python_values(messages), python_values(match_info))
        return pa.array(
            (_serialise_messages(*record, tools) for record in records), arrow_type
        )

    return serialise(messages, match_info)


def _serialise_messages(
    messages: list[dict], match_info: list[dict], tools: Mapping[str, Mapping]
) -> dict:
    """Validate calls and serialise messages in turn order, placing each result after its call."""
    call_positions = {}
    problems_by_key = defaultdict(list)
    for entry in match_info:
        if entry["place"]:
            call_positions[entry["turn"], entry["digest"]] = tuple(
                entry["place"].values()
            )
        else:
            problems_by_key[entry["turn"], entry["digest"]].append(entry["problem"])

    messages_by_key = {
        (message["turn"], message["digest"]): message for message in messages
    }
    output_messages, problems = [], []
    for key in sorted(
        messages_by_key, key=lambda key: (call_positions.get(key, (*key, -1)), key)
    ):
        message = messages_by_key[key]
        output_messages.append(
            fields := {"role": message["role"], "content": message["text"]}
        )
        if message["tool_call_id"] is not None:
            fields["tool_call_id"] = message["tool_call_id"]
        for call in message["calls"] and validate_calls(message["calls"], tools):
            fields.setdefault("tool_calls", []).append(
                {name: call[name] for name in _CALL_FIELDS}
            )
            prefix = "" if call["id"] is None else f"{call['id']}: "
            problems += [prefix + problem for problem in call["problems"]]
        problems += sorted(problems_by_key.get(key, ()))
    return {
        "n_calls": sum(len(message["calls"]) for message in messages),
        "n_linked": len(call_positions),
        "problems": problems,
        "json": canonical_json({"messages": output_messages}),
    }
