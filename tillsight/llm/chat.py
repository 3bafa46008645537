"""Repair the roles of logged conversations at minimum cost and render them with a chat template.

Conversations of typical length are repaired whole. Longer ones are split into parts: each part
computes its repair cost for every pair of start and end states, a second dynamic programming pass
over those costs selects the boundary states, and the parts are then repaired in parallel. The total
cost matches that of an unsplit repair, and no task holds more than one part's text.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import settle
from tillsight.llm.turn_automaton import (
    START,
    TurnAutomaton,
    viterbi_forward,
    viterbi_path,
)
from tillsight.relational import join_null_safe

TURNS_PER_PART = 4096

_PART_KEYS = ["conv_id", "place"]
_RENDERED_SCHEMA = (
    "n_turns int, roles array<string>, cost double, n_merged int, n_relabelled int, "
    "n_inserted int, text string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to ChatML.

    The replacements in ``escapes`` are applied to turn text so it can't be mistaken for a marker.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<\\|im_"),)

    def escaped(self, text: str | None) -> str:
        """Escape template markers in a turn's text."""
        text = text or ""
        for marker, replacement in self.escapes:
            text = text.replace(marker, replacement)
        return text


def format_chats(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``part`` with the number of logged turns, the repaired
    ``roles``, the repair ``cost``, edit counts by type and the rendered ``text``. A conversation
    with at most ``part_turns`` rows has a single part, numbered 0. For longer ones, concatenate the
    parts' texts in order to get the full conversation. No turn's text is dropped.

    Turns are ordered by number, nulls last, with ties broken by role and text (preceded by a hash
    of both when ties alone would exceed the part size). Exact duplicate rows are deduplicated. Null
    text is treated as empty, a null role as unknown, and rows with a null ID as one conversation.
    Other columns are ignored. Empty input produces empty output.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    parts = settle(
        _assign_parts(turns, part_turns)
        .groupBy(_PART_KEYS)
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))
    )
    boundary_states = _compute_boundary_states(
        parts.filter(F.col("place").isNotNull()), automaton
    )
    repaired = _repair_parts_column(automaton, template).alias("repaired")
    return (
        join_null_safe(parts, boundary_states, _PART_KEYS, "left")
        .select("conv_id", F.coalesce("part", F.lit(0)).alias("part"), repaired)
        .select("conv_id", "part", "repaired.*")
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``place``, a sortable part key for long conversations and null for all others."""

    def with_split_count(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        split_counts = df.groupBy(keys).agg(
            F.ceil(F.count("*") / part_turns).alias(output_col)
        )
        return join_null_safe(
            df, settle(split_counts.filter(F.col(output_col) > 1)), keys, "left"
        )

    turn_number = F.coalesce("turn", F.lit(2**63 - 1))
    turns = turns.withColumn(
        "stretch", F.call_function("div", turn_number, F.lit(part_turns))
    )
    turns = with_split_count(turns, ["conv_id"], "parts")
    turns = with_split_count(turns, ["conv_id", "stretch"], "salts")
    part_key = F.struct(
        "stretch",
        F.when(F.col("salts").isNotNull(), turn_number).alias("turn"),
        F.pmod(F.xxhash64("role", "text"), "salts").alias("salt"),
    )
    return turns.withColumn("place", F.when(F.col("parts").isNotNull(), part_key))


def _compute_boundary_states(parts: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Compute each part's index, start state and end state. The last part's end state is null."""

    @F.arrow_udf("array<struct<before: string, after: string, cost: double>>")
    def compute_part_costs(role_lists: pa.Array) -> pa.Array:
        def compute_transition_costs(roles: list[str | None]) -> list[dict]:
            steps = [automaton.transitions[automaton.known(role)] for role in roles]
            return [
                {"before": start_state, "after": end_state, "cost": cost}
                for start_state in automaton.followers
                for end_state, cost in viterbi_forward(steps, start_state)[0].items()
            ]

        return pa.array(map(compute_transition_costs, role_lists.to_pylist()))

    def select_boundary_states(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(key, "ascending") for key in ("stretch", "turn", "salt")]
        )
        steps = (
            {
                (transition["before"], transition["after"]): transition["cost"]
                for transition in costs.as_py()
            }
            for costs in group["costs"]
        )
        path = viterbi_path(steps, START, automaton.closing_costs)
        return pa.table(
            {
                **{key: group[key] for key in _PART_KEYS},
                "part": pa.array(range(len(group)), pa.int32()),
                "before": path[:-1],
                "after": pa.array([*path[1:-1], None], pa.string()),
            }
        )

    part_costs = parts.select(
        *_PART_KEYS, "place.*", compute_part_costs("turns.role").alias("costs")
    )
    schema = f"{parts.select(_PART_KEYS).schema.toDDL()}, part int, before string, after string"
    return settle(
        part_costs.groupBy("conv_id").applyInArrow(select_boundary_states, schema)
    )


def _repair_parts_column(automaton: TurnAutomaton, template: ChatTemplate) -> Column:
    @F.arrow_udf(_RENDERED_SCHEMA)
    def repair_parts(
        turns: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        parts = zip(
            turns, start_states.fill_null(START).to_pylist(), end_states.to_pylist()
        )
        return pa.array(
            [
                _repair_part(part.as_py(), *states, automaton, template)
                for part, *states in parts
            ]
        )

    return repair_parts("turns", "before", "after")


def _repair_part(
    turns: list[dict],
    start_state: str,
    end_state: str | None,
    automaton: TurnAutomaton,
    template: ChatTemplate,
) -> dict:
    """Repair and render a part between two states. Only the final part closes its last turn."""
    logged_roles = [automaton.known(turn["role"]) for turn in turns]
    end_costs = {end_state: 0.0} if end_state else automaton.closing_costs
    path = viterbi_path(
        [automaton.transitions[role] for role in logged_roles], start_state, end_costs
    )
    moves = [automaton.move(*step) for step in zip(logged_roles, path, path[1:])]
    appended_roles = () if end_state else automaton.closings[path[-1]]
    roles, fragments = [], []

    def open_turns(*new_roles: str) -> None:
        for role in new_roles:
            fragments.append(template.closing if roles or start_state != START else "")
            fragments.append(template.opening.format(role=role))
            roles.append(role)

    for turn, move, role in zip(turns, moves, path[1:]):
        if move.merged:
            fragments.append(template.between_merged)
        else:
            open_turns(*move.inserted, role)
        fragments.append(template.escaped(turn["text"]))
    open_turns(*appended_roles)
    return {
        "n_turns": len(turns),
        "roles": roles,
        "cost": float(sum(move.cost for move in moves) + end_costs[path[-1]]),
        "n_merged": sum(move.merged for move in moves),
        "n_relabelled": sum(
            logged_role != role for logged_role, role in zip(logged_roles, path[1:])
        ),
        "n_inserted": sum(len(move.inserted) for move in moves) + len(appended_roles),
        "text": "".join(fragments) + ("" if end_state else template.closing),
    }
