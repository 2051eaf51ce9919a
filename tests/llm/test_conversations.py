"""Tests for conversation repair on synthetic data, against brute force and a reference DP."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swimmable.llm import conversations
from swimmable.llm.auction import Arc, AuctionSolver, collapse_lattice
from swimmable.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from swimmable.llm.turn_edits import EditCosts, cheapest_script
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def find_faults(rows: list[tuple]) -> list[str]:
    faults, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        truncation_flag = (
            "t" if non_whitespace and non_whitespace[-1] not in ".!?" else "-"
        )
        faults.append(
            "b"
            if not non_whitespace
            else "d" if (role, text) in seen else truncation_flag
        )
        seen.add((role, text))
    return faults


def find_best_repair(
    rows: list[tuple], faults: list[str]
) -> tuple[int, str, list[str]]:
    """Return the optimal (cost, audit, lines) by dynamic programming on the last role's initial."""

    def apply_edits(best: dict, options: list[tuple], next_best: dict) -> dict:
        for (prev_state, (cost, audit, lines)), (
            edit_cost,
            edit,
            role,
            text,
        ) in itertools.product(best.items(), options):
            if role is None or prev_state + role[:1] in ("^s", "^u", "su", "ua", "au"):
                state, new_lines = (
                    (prev_state, []) if role is None else (role[0], [f"{role}:{text}"])
                )
                candidate = (cost + edit_cost, audit + edit, lines + new_lines)
                next_best[state] = min(next_best.get(state, candidate), candidate)
        return next_best

    def apply_insertions(best: dict) -> dict:
        for _ in range(3):
            best = apply_edits(
                best, [(3, "I", "user", ""), (3, "I", "assistant", "")], dict(best)
            )
        return best

    best = apply_insertions({"^": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults, strict=True):
        edits = (
            []
            if fault in "bd"
            else [(0, "K", role), (3, "R", "user"), (3, "R", "assistant")]
        )
        options = [
            (edit_cost + 3 * (fault == "t"), *edit, text) for edit_cost, *edit in edits
        ]
        best = apply_insertions(apply_edits(best, [*options, (4, "D", None, None)], {}))
    return min(best["^"], best["a"])


def expected_reports(turns: list[tuple], extra_conv_ids: tuple = ()) -> list[tuple]:
    rows_by_conv = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    for conv_id, turn, role, text in turns:
        rows_by_conv[conv_id].append((turn, role or "", text or ""))
    reports = []
    for conv_id, rows in rows_by_conv.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults = find_faults(rows)
        turn_numbers = {row[0] for row in rows} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        transitions = (a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows))
        n_illegal = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, audit, lines = find_best_repair(rows, faults)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        reports.append(
            (conv_id, n_gaps, *map(faults.count, "bdt"), n_illegal, cost, audit, digest)
        )
    return reports


def generate_malformed_conversation(conv_id: int | None, n_rows: int) -> list[tuple]:
    rng = random.Random(n_rows + (conv_id or 0))
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    suffixes = [".", "!", "? \n", ".", ".", "", ". "]
    rows = []
    for i in range(n_rows):
        turn = rng.choice([2 * i] * 8 + [2 * i - 2, None])
        text = rng.choice([f"say {i}"] * 6 + ["again", " \t"]) + rng.choice(suffixes)
        rows.append((conv_id, turn, rng.choice(roles), None if i % 23 == 9 else text))
    return rows


ARCS = st.lists(
    st.tuples(st.sampled_from("xyz"), st.sampled_from("xyz"), st.integers(0, 3))
)
LAYERS = ARCS.map(
    lambda arcs: [Arc(n, *arc) for n, arc in enumerate([*arcs[:6], ("x", "x", 5)])]
)


@settings(deadline=None, max_examples=200)
@given(st.lists(LAYERS, min_size=2, max_size=4))
def test_auction_finds_lexicographically_first_shortest_path_with_optimal_prices(
    lattice,
):
    arc_sequences = itertools.product(*lattice)
    paths = [
        (sum(arc.cost for arc in path), list(path))
        for path in arc_sequences
        if ["x", *(arc.target for arc in path)] == [*(arc.source for arc in path), "x"]
    ]
    solver, (cost, best_path) = AuctionSolver(lattice, "x"), min(paths)
    assert solver.cheapest_path("x") == best_path and solver.prices[0]["x"] == cost
    for layer, (prices, next_prices) in zip(
        lattice, itertools.pairwise(solver.prices), strict=True
    ):
        assert all(
            prices[a.source] <= a.cost + next_prices[a.target]
            for a in layer
            if a.target in next_prices
        )
    first_arc, _ = AuctionSolver(
        [collapse_lattice(lattice[:-1]), lattice[-1]], "x"
    ).cheapest_path("x")
    assert (first_arc.target, first_arc.cost) == (
        best_path[-1].source,
        cost - best_path[-1].cost,
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=9, insert=1)]
)
def test_edit_scripts_match_brute_force(costs):
    insertions = [("I" * len(roles), roles) for roles in ("", "u", "a", "ua")]
    cost_by_edit = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    turn_codes = ["s-", "u-", "a-", "--", "ut", "ab"]
    for rows in itertools.chain(
        *(itertools.product(turn_codes, repeat=n) for n in range(4))
    ):
        choices = [insertions]
        for role_initial, fault in rows:
            truncation_flag = "t" * (fault == "t")
            edits = [
                ("K" + truncation_flag, role_initial),
                ("R" + truncation_flag, "u"),
                ("R" + truncation_flag, "a"),
            ]
            choices += [[("D", ""), *edits * (fault != "b")], insertions]
        scripts = (
            map("".join, zip(*edits, strict=True))
            for edits in itertools.product(*choices)
        )
        expected = min(
            (
                sum(cost_by_edit.get(edit, costs.truncated) for edit in audit),
                audit.replace("t", ""),
            )
            for audit, roles in scripts
            if VALID_ROLE_PATTERN.fullmatch(roles)
        )
        script = cheapest_script(costs, "".join(rows))
        assert (script.cost, script.audit) == expected


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is the lake clean?"),
        (1, 1, "user", "Is the lake clean?"),
        (1, 2, "user", "It is"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Thanks!"),
    ]
    (part,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(message) for message in part.messages] == [
        (0, "system", "Be brief."),
        (1, "user", "Is the lake clean?"),
        (6, "assistant", "Thanks!"),
    ]
    assert (part.audit, *(part[name] for name in conversations.COUNTS)) == (
        ("KKDDDR", 2, 1, 1, 1, 2, 15)
    )


def test_repairs_short_malformed_conversations_in_one_shuffle(spark, capsys):
    rows = [
        row
        for n in [None, *range(150)]
        for row in generate_malformed_conversation(n, (n or 5) % 12)
    ]
    rows += [
        (-1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + rows[:20]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "key place part rows count cost"
    )
    parts_df = repair_conversations(turns_df)
    assert_rows(repair_report(parts_df), expected_reports(rows))
    for result_df in (parts_df, repair_report(parts_df)):
        result_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1


def test_repairs_long_conversations_optimally_in_bounded_parts(
    spark, monkeypatch, either_scale
):
    monkeypatch.setattr(conversations, "PART_LENGTH", 5)
    lengths = {1: 400, None: 26, 3: 25, 4: 6, 5: 5, 6: 1} | dict.fromkeys(
        range(10, 40), 13
    )
    rows = [
        row
        for conv_id, n_rows in lengths.items()
        for row in generate_malformed_conversation(conv_id, n_rows)
    ]
    rows += [(7, 1, "user", "Hello?")] * 90 + [
        (8, turn, "system", None) for turn in range(12)
    ]
    rows += [(8, 12, "system", "At last."), (8, 13, "assistant", "Yes.")]
    parts_df = repair_conversations(spark.createDataFrame(rows, SCHEMA)).cache()
    assert_rows(repair_report(parts_df), expected_reports(rows))
    assert_rows(
        parts_df.filter("conv_id = 1").select("part", "n_parts"),
        [(n, 80) for n in range(80)],
    )
    parts_df.unpersist()


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert (
        repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def assert_repaired(actual_rows: list, turns: list[tuple]) -> None:
    """Assert that each conversation is numbered consecutively from 0 and optimally repaired."""
    lines_by_conv = defaultdict(list)
    for conv_id, turn, role, text, _ in sorted(actual_rows, key=lambda row: row.turn):
        assert turn == len(lines_by_conv[conv_id])
        lines_by_conv[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in expected_reports(turns):
        assert (
            hashlib.sha256(
                "\n".join(lines_by_conv.pop(conv_id, [])).encode()
            ).hexdigest()
            == digest
        )
    assert not lines_by_conv


def test_repaired_turns_include_source_turn_number(spark):
    rows = [(1, 3, "user", "Hi."), (1, 4, "user", "Hi."), (2, 0, "user", " ")]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    expected = [(1, 0, "user", "Hi.", 3), (1, 1, "assistant", "", None)]
    assert_rows(repaired_turns(repair_conversations(turns_df)), expected)
    assert repaired_turns(repair_conversations(turns_df.limit(0))).isEmpty()


def test_repaired_turns_are_numbered_consecutively_across_parts(spark, at_scale):
    rng = random.Random(3)
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", None]),
            f"Line {rng.randrange(300)}.",
        )
        for conv_id, length in {None: 200, 1: 70, 2: 5}.items()
        for turn in range(length)
    ]
    repaired_df = repaired_turns(
        repair_conversations(spark.createDataFrame(turns, SCHEMA))
    )
    assert_repaired(repaired_df.collect(), turns)
