"""Finding the faults of conversations, and repairing their structure with the cheapest edits.

Faults are found by built-in functions. Only the *shape* of a conversation, two characters for each
row, goes to the parser, and its edits are applied to the texts by built-in functions again.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from homesift.functions.sql import collection_literal, exprs, quote_all, with_columns
from homesift.llm.role_grammar import (
    START_STATE,
    Repair,
    RoleGrammar,
    Token,
    Transfer,
    compose_transfers,
    find_boundary_states,
)
from homesift.operators.sequences import prepare_ordered_rows
from homesift.operators.skew import (
    HotKeys,
    lookup_join,
    saved,
    checkpoint_with_aggregates,
)

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_PART_KEY = ["conversation", "part"]
_ROW_ORDER = ["turn", "role", "text"]
_ADJACENT_TURN_EXPR = "struct(turn, initial)"
_IS_LAST_PART = "part + 1 = n_parts"
_SHAPE_CACHE_SIZE = 4096

_MESSAGE_TYPE = pa.struct({"row_no": pa.int32(), "role": pa.string()})
_EDITS_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "messages": pa.list_(_MESSAGE_TYPE)}
)
_BOUNDARY_STATE_FIELDS = {"before": pa.int32(), "after": pa.int32()}
_TRANSFER_TYPE = pa.list_(
    pa.struct(
        {
            **_BOUNDARY_STATE_FIELDS,
            "cost": pa.int64(),
            "audit": pa.string(),
            "initials": pa.string(),
        }
    )
)


def repair_structure(
    turns: DataFrame, grammar: RoleGrammar = RoleGrammar(), part_turns: int = 1024
) -> DataFrame:
    """Make each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) legal.

    A row is *blank* if its text is all ASCII white space, else a *duplicate* if an earlier row has
    its role and text, else *truncated* if it doesn't end in ``.``, ``!`` or ``?``. Blank and
    duplicate rows are deleted. Any other row is kept, given another role or deleted, and empty
    messages are inserted, whichever is cheapest in all.

    The result has a row for each ``conv_id`` and ``part`` of its ``n_parts``, with the repaired
    ``messages`` (``turn``, ``role``, ``text``), the ``audit`` of one letter per edit, its ``cost``,
    the number of rows with each fault, the ``gaps`` in the turn numbers, and the ``illegal`` pairs
    of adjacent roles. Of equally cheap repairs, that with the least audit is taken.

    A part has at most ``part_turns`` rows, so an ordinary conversation has one. A longer one is
    still repaired as a whole, though no task holds it: its parts' messages and audits, joined in
    order, and the sums of their counts don't depend on ``part_turns``.

    A null role or text is empty, a null turn comes first, and rows without a ``conv_id`` form one
    conversation. Rows of one turn are ordered by role and text, and each repeat of a row counts. A
    text of any length is judged whole. Other columns are ignored, and no rows give no rows.
    """
    if part_turns < 2:
        raise ValueError("A part must have room for two turns.")
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"if(left(role, 1) IN ({quote_all(grammar.roles)}), left(role, 1), ' ') AS initial",
    )
    rows = HotKeys(rows, ["conversation"], part_turns).with_task_counts(rows)
    parts = _prepare_short_conversations(rows.where("_n_tasks = 1"), grammar)
    long = with_columns(
        rows.where("_n_tasks > 1"), copy_id="monotonically_increasing_id()"
    )
    long, (n_long_rows,) = checkpoint_with_aggregates(long, "count(*)")
    if n_long_rows:
        parts = parts.unionByName(_split_long_conversations(long, grammar, part_turns))

    message = """named_struct(
        'turn', get(rows, it.row_no).turn,
        'role', coalesce(it.role, get(rows, it.row_no).role),
        'text', coalesce(get(rows, it.row_no).text, ''))"""
    return with_columns(_with_edits(parts, grammar), cost="edits.cost").selectExpr(
        *("conversation.conv_id", "part", "n_parts"),
        *(
            f"transform(edits.messages, it -> {message}) AS messages",
            "edits.audit",
            *COUNT_COLUMNS,
        ),
    )


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_structure``: its counts, audit and checksum.

    ``repaired_sha256`` is that of the lines ``role:text``. This hash can only be computed in order,
    so the parts of a long conversation stream through it one after another.
    """
    lines = r"array_join(transform(messages, it -> it.role || ':' || it.text), '\n')"
    parts = parts.selectExpr("* EXCEPT (messages)", f"CAST({lines} AS binary) AS lines")
    columns = ["conv_id", *COUNT_COLUMNS, "audit"]
    whole = parts.where("n_parts = 1").selectExpr(
        *columns, "sha2(lines, 256) AS repaired_sha256"
    )
    long = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole.union(
        long.mapInArrow(_build_report_batches, whole.schema.toNullable())
    )


def _prepare_short_conversations(rows: DataFrame, grammar: RoleGrammar) -> DataFrame:
    in_turn = f"OVER (PARTITION BY conversation ORDER BY {', '.join(_ROW_ORDER)})"
    previous = f"lag({_ADJACENT_TURN_EXPR}) {in_turn}"
    rows = with_columns(rows, nth=f"row_number() {in_turn}", previous=previous)
    is_repeat = "nth > min(nth) OVER (PARTITION BY conversation, role, text)"
    parts = _aggregate_parts(
        with_columns(rows, part="0L", is_repeat=is_repeat), grammar
    )
    return with_columns(
        parts, n_parts="1L", before=str(START_STATE), after=str(grammar.accepting)
    )


def _split_long_conversations(
    rows: DataFrame, grammar: RoleGrammar, part_turns: int
) -> DataFrame:
    """Their parts, each with the stack tops that the best repair of the whole has around it."""

    @arrow_udf(from_arrow_type(_TRANSFER_TYPE))
    def transfer_of(shapes: pa.Array, is_last: pa.Array) -> pa.Array:
        tokens = map(_tokenize_shape, shapes.to_pylist())
        return _serialize_transfers(map(grammar.transfer, tokens, is_last.to_pylist()))

    ordered = prepare_ordered_rows(rows, ["conversation"], [*_ROW_ORDER, "copy_id"])
    rows = saved(
        ordered.with_previous("previous", _ADJACENT_TURN_EXPR)
        .with_running_count("nth")
        .rows
    )
    firsts = rows.groupBy("conversation", "role", "text").agg(*exprs("min(nth) AS nth"))
    firsts = firsts.selectExpr("conversation", "nth", "true AS is_first")
    rows = rows.join(firsts, ["conversation", "nth"], "left")
    rows = with_columns(
        rows, part=f"(nth - 1) DIV {part_turns}", is_repeat="is_first IS NULL"
    )
    parts, (last_part,) = checkpoint_with_aggregates(
        _aggregate_parts(rows, grammar), "max(part)"
    )

    lengths = parts.groupBy("conversation").agg(*exprs("count(*) AS n_parts"))
    parts = lookup_join(parts, lengths, ["conversation"])
    transfer = transfer_of("shape", expr(_IS_LAST_PART)).alias("transfer")
    tops = _resolve_boundary_states(
        saved(parts.select(*_PART_KEY, transfer)), last_part, grammar, part_turns
    )
    return parts.join(tops, _PART_KEY)


def _aggregate_parts(rows: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """The ``rows`` of each part in order, its ``shape``, and its counts."""
    last = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
    fault = f"""CASE WHEN {last} = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
                     WHEN {last} NOT IN ('.', '!', '?') THEN 'truncated' ELSE 'none' END"""
    legal_pairs = collection_literal(sorted(grammar.legal_pairs()), "array<string>")
    row = "struct(bigint(nth) AS nth, turn, role, text, initial || left(fault, 1) AS shape)"
    summaries = exprs(
        f"sort_array(collect_list({row})) AS rows",
        "try_sum(greatest(try_subtract(turn, previous.turn) - 1, 0)) AS gaps",
        *(f"count_if(fault = '{name}') AS {name}" for name in FAULT_TYPES),
        f"count_if(NOT array_contains({legal_pairs}, previous.initial || initial)) AS illegal",
    )
    parts = with_columns(rows, fault=fault).groupBy(*_PART_KEY).agg(*summaries)
    return with_columns(parts, shape="array_join(rows.shape, '')")


def _resolve_boundary_states(
    stretches: DataFrame, last_part: int, grammar: RoleGrammar, group_size: int
) -> DataFrame:
    """From the ``transfer`` of each stretch, the tops ``before`` and ``after`` it.

    Each group of stretches is one stretch of the next level, until a conversation is one group.
    """

    @arrow_udf(from_arrow_type(_TRANSFER_TYPE))
    def chain(groups: pa.Array) -> pa.Array:
        return _serialize_transfers(
            map(compose_transfers, _deserialize_transfers(groups))
        )

    @arrow_udf("array<int>")
    def trace(groups: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        tops = map(
            find_boundary_states,
            _deserialize_transfers(groups),
            before.to_pylist(),
            after.to_pylist(),
        )
        return pa.array(list(tops), pa.list_(pa.int32()))

    groups = stretches.groupBy(
        "conversation", expr(f"part DIV {group_size} AS group_no")
    )
    groups = groups.agg(
        *exprs("sort_array(collect_list(struct(part, transfer))) AS members")
    )
    groups = groups.selectExpr(
        "conversation", "group_no AS part", "members.transfer AS transfers"
    )
    if last_part < group_size:
        groups = with_columns(
            groups, before=str(START_STATE), after=str(grammar.accepting)
        )
    else:
        coarser = groups.select(*_PART_KEY, chain("transfers").alias("transfer"))
        around = _resolve_boundary_states(
            coarser, last_part // group_size, grammar, group_size
        )
        groups = groups.join(around, _PART_KEY)
    members = f"""transform(slice(tops, 2, size(transfers)), (after, n) ->
        struct(part * {group_size} + n AS part, tops[n] AS before, after))"""
    traced = groups.withColumn("tops", trace("transfers", "before", "after"))
    return traced.selectExpr("conversation", f"inline({members})")


def _with_edits(parts: DataFrame, grammar: RoleGrammar) -> DataFrame:
    def edits_of(shape: str, before: int, after: int, is_last: bool) -> dict:
        repair = grammar.repairs(_tokenize_shape(shape), before, is_last)[after]
        messages = list(_iter_repaired_messages(repair, grammar))
        return {"cost": repair.cost, "audit": repair.audit, "messages": messages}

    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def parse(
        shapes: pa.Array, before: pa.Array, after: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (shapes, before, after, is_last))
        return pa.array(
            list(map(lru_cache(_SHAPE_CACHE_SIZE)(edits_of), *columns)), _EDITS_TYPE
        )

    return parts.withColumn(
        "edits", parse("shape", "before", "after", expr(_IS_LAST_PART))
    )


def _tokenize_shape(shape: str) -> list[Token]:
    pairs = zip(shape[::2], shape[1::2])
    return [Token(initial, fault in "bd", fault == "t") for initial, fault in pairs]


def _iter_repaired_messages(
    repair: Repair, grammar: RoleGrammar
) -> Iterator[tuple[int | None, str | None]]:
    """For each message the row that it comes from, and the role that it is given, if any."""
    initials, row_no = iter(repair.initials), 0
    for edit in repair.audit:
        if edit != "D":
            role = grammar.roles[next(initials)]
            yield None if edit == "I" else row_no, None if edit == "K" else role
        row_no += edit != "I"


def _serialize_transfers(transfers: Iterable[Transfer]) -> pa.Array:
    cells = [[(*tops, *repair) for tops, repair in it.items()] for it in transfers]
    return pa.array(cells, _TRANSFER_TYPE)


def _deserialize_transfers(groups: pa.Array) -> Iterator[list[Transfer]]:
    def transfer_of(cells: list[dict]) -> Transfer:
        values = map(dict.values, cells)
        return {(before, after): Repair(*repair) for before, after, *repair in values}

    return (list(map(transfer_of, group.as_py())) for group in groups)


def _build_report_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(n, 1) for batch in batches for n in range(len(batch)))
    for _, parts in groupby(rows, lambda row: row["conv_id"][0].as_py()):
        digest, gap, audits, totals = (
            hashlib.sha256(),
            b"",
            [],
            dict.fromkeys(COUNT_COLUMNS, 0),
        )
        for row in parts:
            [part] = row.to_pylist()
            if part["lines"]:
                digest.update(gap + part["lines"])
                gap = b"\n"
            audits.append(part["audit"])
            totals = {name: total + (part[name] or 0) for name, total in totals.items()}
        report = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        columns = {name: [value] for name, value in report.items()}
        yield pa.record_batch({"conv_id": row["conv_id"], **columns})
