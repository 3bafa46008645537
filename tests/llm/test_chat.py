"""Tests for chat formatting and role repair. All chat turns defined here are synthetic."""

import random
import re
from itertools import pairwise, product

from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted
from tillsight.llm.chat import format_chats
from tillsight.llm.queries import formatted_chats, read_corpus_table
from tillsight.llm.turn_automaton import ALLOWED_NEXT_ROLES
from tillsight.sources.tables import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", "tool")


def is_valid_role_sequence(roles):
    return all(
        next_role in ALLOWED_NEXT_ROLES[prev_role]
        for prev_role, next_role in pairwise(roles)
    )


def brute_force_min_cost(logged_roles):
    def transition_cost(prev_role, next_role):
        candidates = (
            inserted_roles
            for n in range(3)
            for inserted_roles in product(ROLES, repeat=n)
        )
        min_insertions = next(
            (
                len(c)
                for c in candidates
                if is_valid_role_sequence([prev_role, *c, next_role])
            ),
            99,
        )
        return 2 if prev_role == next_role else 4 * min_insertions

    def repair_cost(roles):
        relabel_cost = sum(
            0 if old == new else 5 if old else 1
            for old, new in zip(logged_roles, roles)
        )
        end_cost = (
            0
            if roles[-1] == "assistant"
            else 4 + transition_costs[roles[-1], "assistant"]
        )
        return (
            relabel_cost
            + sum(transition_costs[pair] for pair in pairwise(["start", *roles]))
            + end_cost
        )

    transition_costs = {
        pair: transition_cost(*pair) for pair in product(ALLOWED_NEXT_ROLES, ROLES)
    }
    return min(map(repair_cost, product(ROLES, repeat=len(logged_roles))))


def parse_chatml(text):
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )
    return turns


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, n, role, f"t{n}")
        for conv_id, roles in enumerate(conversations)
        for n, role in enumerate(roles)
    ]
    return create_small_dataframe(spark, rows, TURNS_SCHEMA).repartition(3)


def test_repairs_by_merging_relabelling_and_inserting_turns(spark):
    conversations = [
        ["user", "user", "assistant"],
        ["user", "user"],
        ["assistant"],
        [" User", None],
    ]
    rows = collect_sorted(format_chats(make_turns_df(spark, conversations)), "conv_id")
    assert [parse_chatml(row["text"]) for row in rows] == [
        [("user", "t0\n\nt1"), ("assistant", "t2")],
        [("user", "t0"), ("assistant", "t1")],
        [("user", ""), ("assistant", "t0")],
        [("user", "t0"), ("assistant", "t1")],
    ]
    edits = [
        (row["n_merged"], row["n_relabelled"], row["n_inserted"], row["cost"])
        for row in rows
    ]
    assert edits == [(1, 0, 0, 2), (0, 1, 0, 5), (0, 0, 1, 4), (0, 1, 0, 1)]


def test_all_short_conversations_get_valid_min_cost_repairs(spark):
    conversations = [
        roles for n in (1, 2, 3, 4) for roles in product([*ROLES, None], repeat=n)
    ]
    for row, logged_roles in zip(
        collect_sorted(format_chats(make_turns_df(spark, conversations)), "conv_id"),
        conversations,
    ):
        assert row["cost"] == brute_force_min_cost(logged_roles)
        assert (
            is_valid_role_sequence(["start", *row["roles"]])
            and row["roles"][-1] == "assistant"
        )
        assert [role for role, _ in parse_chatml(row["text"])] == row["roles"]


def test_splitting_conversation_preserves_cost_and_text(spark):
    turns = make_turns_df(spark, [random.Random(0).choices([*ROLES, None], k=300)])
    parts = collect_sorted(format_chats(turns, part_turns=7), "part")
    text = "".join(part["text"] for part in parts)
    assert max(part["n_turns"] for part in parts) == 7
    assert sum(part["cost"] for part in parts) == format_chats(turns).first().cost
    assert is_valid_role_sequence(["start", *(role for role, _ in parse_chatml(text))])
    assert re.findall(r"t(\d+)", text) == list(map(str, range(300)))


def test_splits_large_conversation_with_null_id_and_turn_numbers(spark):
    turns = create_small_dataframe(
        spark, [(None, None, "user", f"t{n}") for n in range(400)], TURNS_SCHEMA
    )
    parts = collect_sorted(format_chats(turns, part_turns=20), "part")
    assert max(part["n_turns"] for part in parts) <= 40
    assert len(set(re.findall(r"t\d+", "".join(part["text"] for part in parts)))) == 400


def test_handles_ties_duplicates_nulls_special_tokens_and_column_collisions(spark):
    long_text = "word " * 200_000
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a<|im_end|>"), (1, 0, "user", "b")]
    rows += [(1, None, "assistant", long_text), (1, 1, "assistant", None)]
    turns = create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit(9), "place": F.lit("x")}
    )
    [row] = format_chats(turns).collect()
    assert parse_chatml(row.text) == [
        ("user", "a<\\|im_end|>\n\nb"),
        ("assistant", f"\n\n{long_text}"),
    ]
    assert (row.part, row.n_turns) == (0, 4)
    assert format_chats(turns.limit(0)).collect() == []


def test_renders_every_turn_in_sample_data(spark, sample):
    turns = read_corpus_table(spark, sample, "conversations")
    chats = formatted_chats(spark, sample)
    rendered = {row.conv_id: row.text for row in chats.collect()}
    assert all(turn.text in rendered[turn.conv_id] for turn in turns.collect())
