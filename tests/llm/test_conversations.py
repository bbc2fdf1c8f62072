"""Test conversation repair against an exhaustive search over edits. All chat turns defined here are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import product

import pytest

from insightmill.llm import jobs
from insightmill.llm.conversations import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from insightmill.llm.price_lattice import EMPTY, EditCosts, Lattice, get_closing_edits
from insightmill.llm.tables import CONVERSATIONS_SCHEMA
from insightmill.storage.runs import get_latest_run
from tests.llm.corpus import make_test_dataframe
from tests.support import assert_same_rows, read_input_rows, collect_tuples


def min_cost_repair(turns):
    """Find the cheapest repair of (role, text, fault) turns by uniform-cost search; return (cost, edits, lines)."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, position, role_codes, lines = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edits, lines
        transitions = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        for role, text, fault in turns[position : position + 1]:
            heapq.heappush(
                queue, (cost + 4, edits + "D", position + 1, role_codes, lines)
            )
            if fault in (None, "truncated"):
                transitions += [("K", 3 * bool(fault), 1, role, text)]
                transitions += [
                    ("R", 3 + 3 * bool(fault), 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, step, role, text in transitions:
            next_role_codes = role_codes + (role[:1] or "-")
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edits + edit,
                    position + step,
                    next_role_codes,
                    (*lines, f"{role}:{text}"),
                ),
            )


def expected_report(rows):
    """Build the expected report row, excluding the id, from one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns = []
    turn_numbers = {turn for has_number, turn, _, _ in rows if has_number}
    for _, _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        fault_flags = (
            not stripped,
            any((role, text) == turn[:2] for turn in turns),
            stripped[-1:] not in tuple(".!?"),
        )
        turns.append(
            (
                role,
                text,
                next(
                    (name for name, has_fault in zip(FAULTS, fault_flags) if has_fault),
                    None,
                ),
            )
        )
    cost, edits, lines = min_cost_repair(turns)
    gaps = (
        min(max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in zip(turns, turns[1:])
    )
    fault_counts = Counter(fault for _, _, fault in turns)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        gaps,
        *(fault_counts[name] for name in FAULTS),
        invalid_transitions,
        cost,
        edits,
        digest,
    )


def expected_reports(rows):
    return [
        (
            conversation_id,
            *expected_report([row[1:] for row in rows if row[0] == conversation_id]),
        )
        for conversation_id in {row[0] for row in rows}
    ]


def test_auction_finds_first_min_cost_repair_for_all_short_conversations():
    for length in range(1, 5):
        for turn_codes in map("".join, product("suaoSUAx", repeat=length)):
            lattice = Lattice(turn_codes, EditCosts())
            costs = EditCosts()
            edits, cost, state = lattice.trace(lattice.auction(costs.closing), EMPTY)
            turns = [
                (
                    code.lower(),
                    "",
                    "blank" if code == "x" else "truncated" if code.isupper() else None,
                )
                for code in turn_codes
            ]
            assert (
                cost + costs.closing[state],
                edits + get_closing_edits(state),
            ) == min_cost_repair(turns)[:2], turn_codes


def generate_malformed_rows(num_conversations, max_turns):
    rng, rows = random.Random(max_turns), []
    for conversation_id in range(num_conversations):
        for turn in range(rng.randint(1, max_turns)):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 6
                + ["user", "system", "tool", "User", "", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 6
                + [f"Cut {turn}", f"É{turn}? \n", "Again!", " \t", "\xa0", None]
            )
            rows += [
                (conversation_id, rng.choice([turn] * 9 + [turn + 3, None]), role, text)
            ] * rng.choice([0, 1, 1, 1, 1, 2])
    rows += [(None, turn, "user", "No name.") for turn in range(9)] + [
        (-1, None, "system", "Alone.")
    ] * 30
    return [
        *rows,
        (-2, -(2**63), "user", "word " * 100_000),
        (-2, 2**63 - 1, "assistant", "Far apart."),
    ]


def test_reports_match_brute_force(spark):
    rows = generate_malformed_rows(150, 9)
    assert_same_rows(
        build_repair_report(
            repair_conversations(make_test_dataframe(spark, rows, CONVERSATIONS_SCHEMA))
        ),
        expected_reports(rows),
    )


def test_chunked_repair_limits_chunk_size_and_matches_brute_force(spark, as_if_large):
    rows = generate_malformed_rows(25, 70)
    repairs_df = repair_conversations(
        make_test_dataframe(spark, rows, CONVERSATIONS_SCHEMA), piece_turns=4, fan_in=5
    ).cache()
    assert repairs_df.selectExpr("max(size(turns))").first()[0] == 4
    assert_same_rows(build_repair_report(repairs_df), expected_reports(rows))
    repairs_df.unpersist()


def test_repaired_turns_include_edit_codes(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", "Hi."),
        ("user", "Bye."),
    ]
    repairs_df = repair_conversations(
        make_test_dataframe(
            spark,
            [(7, turn, *row) for turn, row in enumerate(messages)],
            CONVERSATIONS_SCHEMA,
        )
    )
    assert [
        row[3:] for row in sorted(collect_tuples(get_repaired_turns(repairs_df)))
    ] == [
        ("K", 0, "system", "Be kind."),
        ("K", 1, "user", "Hello?"),
        ("I", None, "assistant", ""),
        ("K", 3, "user", "Hi."),
        ("R", 4, "assistant", "Bye."),
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        collect_tuples(
            build_repair_report(
                repair_conversations(
                    make_test_dataframe(spark, [], CONVERSATIONS_SCHEMA)
                )
            )
        )
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


def test_job_repairs_sample_and_publishes_turns(spark, sample, tmp_path):
    expected = expected_reports(read_input_rows(sample, "conversations"))
    assert_same_rows(jobs.corpus_conversations(spark, sample, str(tmp_path)), expected)
    assert get_latest_run(spark, str(tmp_path)).figures["turns"] == sum(
        len(row[-2].replace("D", "")) for row in expected
    )
