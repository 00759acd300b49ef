"""Repair conversation role sequences at minimum cost and render them as training text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homesift.functions.sql import quote_all, with_columns
from homesift.llm.arrays import iter_weighted_slices
from homesift.llm.turn_automaton import (
    START,
    UNKNOWN,
    TurnRepair,
    TurnRules,
    compose_transfers,
)
from homesift.operators.sequences import prepare_ordered_rows
from homesift.operators.skew import HotKeys, lookup_join, checkpoint_with_aggregates

_PART_KEYS = ["conversation", "part"]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text", "copy_id"]
# Boundary states of a whole conversation. The end state is null, so the cheapest ending decides it.
_UNSPLIT_BOUNDARY_STATES = {"before": str(START), "after": "int(NULL)"}
_OUTPUT_KEYS = ["conv_id", "part", "n_parts"]
_RENDERED_SCHEMA = """text string, roles array<string>, continues_message boolean,
    assistant_spans array<struct<start: int, stop: int>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, cost double"""
_TURN_BATCH_SIZE = 4096
_REPAIR_CACHE_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of a message, and the separator between turns merged into it."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    # Special tokens in a turn's text could forge a message, so they are escaped with a space.
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape each marker in ``text`` by inserting a space after its first character."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def repair_and_render(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations given as ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Dynamic programming over the automaton in ``rules`` finds the cheapest edits that make each
    conversation valid: merging a turn into the previous message, relabelling it, or inserting empty
    messages. No text is dropped.

    The result has one row per ``conv_id`` and ``part`` (out of ``n_parts``), with the rendered
    ``text``, the message ``roles``, the ``assistant_spans`` (character ranges to train on), turn
    and repair counts, and the repair ``cost``. A part has at most ``part_turns`` turns, so a typical
    conversation has one part. Longer ones are still repaired as a whole, without being loaded into
    a single task. Every part consists of complete, closed messages. If a part's first turn was
    merged into the previous part's last message, it reopens that message and sets
    ``continues_message``.

    Role matching ignores case and surrounding spaces. Null roles and roles not in ``rules`` are
    unknown, and their text is excluded from the spans. Null text is treated as empty, text is never
    truncated, null turn numbers sort last, and rows with a null ``conv_id`` form one conversation.
    Exact duplicates of a numbered turn are removed, and ties on turn number are broken by role and
    text. Other columns are ignored, and empty input gives an empty result.
    """
    if part_turns < 2:
        raise ValueError("A part must have room for two turns.")
    role_position = (
        f"array_position(array({quote_all(rules.states)}), lower(trim(role)))"
    )
    df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS is_unnumbered",
        "turn",
        f"int(coalesce(nullif({role_position}, 0) - 1, {UNKNOWN})) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
        "if(turn IS NULL, monotonically_increasing_id(), 0) AS copy_id",
    )
    df = HotKeys(df, ["conversation"], part_turns).with_task_counts(df)
    short_df = _group_into_parts(with_columns(df.where("_n_tasks = 1"), part="0L"))
    long_df = _split_long_conversations(df.where("_n_tasks > 1"), rules, part_turns)
    parts_df = with_columns(
        short_df, n_parts="1L", **_UNSPLIT_BOUNDARY_STATES
    ).unionByName(long_df)
    parts_df = with_columns(parts_df, conv_id="conversation.conv_id").drop(
        "conversation"
    )

    rendered_schema = StructType.fromDDL(_RENDERED_SCHEMA)
    schema = StructType([*parts_df.select(*_OUTPUT_KEYS).schema, *rendered_schema])
    render = partial(_render_parts, rules, template, to_arrow_schema(rendered_schema))
    return parts_df.mapInArrow(render, schema)


def _group_into_parts(df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns")
    parts_df = df.groupBy(*_PART_KEYS).agg(sorted_turns)
    return parts_df.selectExpr(
        *_PART_KEYS, "turns.role AS roles", "turns.text AS texts"
    )


def _split_long_conversations(
    df: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    """Split conversations into parts, with boundary states from the cheapest overall repair."""

    @arrow_udf("binary")
    def compute_transfers(role_lists: pa.Array) -> pa.Array:
        return _serialize_transfers(
            rules.transfer_costs(roles.as_py()) for roles in role_lists
        )

    numbered = prepare_ordered_rows(
        df.distinct(), ["conversation"], _TURN_ORDER
    ).with_running_count("nth")
    numbered = with_columns(numbered.rows, part=f"(nth - 1) DIV {part_turns}")
    parts_df, (max_part,) = checkpoint_with_aggregates(
        _group_into_parts(numbered), "coalesce(max(part), 0)"
    )
    transfers_df = parts_df.select(
        *_PART_KEYS, compute_transfers("roles").alias("transfer")
    )
    part_counts_df = parts_df.groupBy("conversation").agg(expr("count(*) AS n_parts"))
    parts_df = lookup_join(parts_df, part_counts_df, ["conversation"])
    return parts_df.join(
        _compute_boundary_states(transfers_df, max_part, rules, part_turns), _PART_KEYS
    )


def _compute_boundary_states(
    parts_df: DataFrame, max_part: int, rules: TurnRules, group_size: int
) -> DataFrame:
    """Compute each part's ``before`` and ``after`` states from the ``transfer`` cost matrices.

    Parts are processed in groups. If a conversation spans several groups, each is first reduced to
    a single matrix, and the groups' boundary states are computed recursively.
    """

    @arrow_udf("binary")
    def compose_group_transfers(groups: pa.Array) -> pa.Array:
        return _serialize_transfers(
            map(compose_transfers, _deserialize_transfers(groups, rules))
        )

    @arrow_udf("array<int>")
    def decode_states(groups: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        transfers = _deserialize_transfers(groups, rules)
        states = map(
            rules.states_around, transfers, before.to_pylist(), after.to_pylist()
        )
        return pa.array(list(states), pa.list_(pa.int32()))

    groups_df = parts_df.groupBy(
        "conversation", expr(f"part DIV {group_size} AS group_no")
    )
    groups_df = groups_df.agg(
        expr("sort_array(collect_list(struct(part, transfer))) AS members")
    )
    groups_df = groups_df.selectExpr(
        "conversation", "group_no AS part", "members.transfer AS transfers"
    )
    if max_part < group_size:
        groups_df = with_columns(groups_df, **_UNSPLIT_BOUNDARY_STATES)
    else:
        composed_df = groups_df.select(
            *_PART_KEYS, compose_group_transfers("transfers").alias("transfer")
        )
        groups_df = groups_df.join(
            _compute_boundary_states(
                composed_df, max_part // group_size, rules, group_size
            ),
            _PART_KEYS,
        )

    part_states_expr = f"""transform(transfers, (transfer, n) -> named_struct(
        'part', part * {group_size} + n, 'before', states[n], 'after', states[n + 1]))"""
    states_df = groups_df.withColumn(
        "states", decode_states("transfers", "before", "after")
    )
    return states_df.selectExpr("conversation", f"inline({part_states_expr})")


def _serialize_transfers(transfers: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([transfer.tobytes() for transfer in transfers], pa.binary())


def _deserialize_transfers(groups: pa.Array, rules: TurnRules) -> Iterator[np.ndarray]:
    shape = (-1, len(rules.states), len(rules.states))
    return (np.frombuffer(b"".join(group.as_py())).reshape(shape) for group in groups)


def _render_parts(
    rules: TurnRules,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cached_repair = lru_cache(_REPAIR_CACHE_SIZE)(rules.repair)
    for batch in batches:
        for row_slice in iter_weighted_slices(
            batch["roles"].value_lengths().to_numpy(), _TURN_BATCH_SIZE
        ):
            rendered_rows = []
            for part in batch[row_slice].to_pylist():
                renderer = _PartRenderer(template, rules.states)
                steps = cached_repair(
                    tuple(part["roles"]), part["before"], part["after"]
                )
                for step, role, text in zip(steps, part["roles"], part["texts"]):
                    renderer.add_turn(step, role, text)
                is_last = part["part"] + 1 == part["n_parts"]
                renderer.finish(
                    rules.ending(steps[-1].role) if is_last else (), rules.insert
                )
                rendered_rows.append(renderer.result())
            columns = pa.RecordBatch.from_pylist(rendered_rows, schema).columns
            keys = batch[row_slice].select(_OUTPUT_KEYS)
            yield pa.record_batch(
                [*keys.columns, *columns], [*keys.schema.names, *schema.names]
            )


class _PartRenderer:
    """Renders one conversation part as a sequence of complete messages."""

    def __init__(self, template: ChatTemplate, role_names: tuple[str, ...]) -> None:
        self._template = template
        self._names = role_names
        self._continues_message = False
        self._pieces: list[str] = []
        self._length = 0
        self._roles: list[str] = []
        self._spans: list[dict[str, int]] = []
        self._totals = dict.fromkeys(
            "n_turns n_merged n_relabelled n_inserted cost".split(), 0
        )

    def add_turn(self, step: TurnRepair, original_role: int, text: str) -> None:
        """Append a turn, applying the repair described by ``step``."""
        self._insert(step.inserted)
        if step.is_merged and self._roles:
            self._write(self._template.joiner)
        else:
            self._continues_message |= step.is_merged
            self._open(step.role)
        start = self._length
        self._write(self._template.defused(text))
        if self._names[step.role] == "assistant" and original_role != UNKNOWN:
            self._spans.append({"start": start, "stop": self._length})
        self._totals["n_turns"] += 1
        self._totals["n_merged"] += step.is_merged
        self._totals["n_relabelled"] += step.role != original_role
        self._totals["cost"] += step.cost

    def finish(self, inserted_roles: tuple[int, ...], insert_cost: float) -> None:
        """Append an empty message for each of ``inserted_roles``, then close the last message."""
        self._insert(inserted_roles)
        self._totals["cost"] += insert_cost * len(inserted_roles)
        self._write(self._template.closing)

    def result(self) -> dict:
        """Return the output row for this part."""
        return {
            "text": "".join(self._pieces),
            "roles": self._roles,
            "continues_message": self._continues_message,
            "assistant_spans": self._spans,
            **self._totals,
        }

    def _insert(self, roles: tuple[int, ...]) -> None:
        for role in roles:
            self._open(role)
        self._totals["n_inserted"] += len(roles)

    def _open(self, role: int) -> None:
        if self._roles:
            self._write(self._template.closing)
        self._write(self._template.opening.format(role=self._names[role]))
        self._roles.append(self._names[role])

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self._length += len(text)
