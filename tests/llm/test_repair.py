"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from tabweave.execution import session_options
from tabweave.llm import audit_steps, jobs
from tabweave.llm.repair import repair_conversations
from tabweave.llm.role_edits import EditCosts, EditPlanner, TurnSymbol
from tabweave.sources.tables import create_small_table
from tests.llm import plain_repair
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import no_slow_steps, physical_plan, disable_partition_coalescing

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plan_repair(planner, turns):
    symbols = (
        TurnSymbol(role[0], violation)
        for (role, _), violation in zip(turns, plain_repair.find_violations(turns))
    )
    return planner.repair(
        [(symbol, len(list(group))) for symbol, group in groupby(symbols)]
    )


def digests(turns):
    return {
        row[0]: tuple(row[1:])
        for row in repair_conversations(turns).digests().collect()
    }


def test_edit_scripts_match_exhaustive_search_for_short_conversations():
    planner = EditPlanner()
    turn_templates = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""])
    )
    for length in range(4):
        for combination in product(turn_templates, repeat=length):
            turns = [
                (role, text.format(i)) for i, (role, text) in enumerate(combination)
            ]
            expected = plain_repair.search(turns)
            assert (
                plan_repair(planner, turns) == expected[:2]
                and plain_repair.solve_with_dp(turns) == expected
            )


def test_edit_scripts_match_reference_dp_for_long_runs():
    rng, planner = random.Random(0), EditPlanner()
    for _ in range(150):
        turns = []
        for _ in range(rng.randint(1, 6)):
            role, text = rng.choice(
                ["system", "user", "assistant", "tool"]
            ), rng.choice(["{}.", "{}", "", "Again."])
            turns += [
                (role, text.format(len(turns) + i))
                for i in range(rng.choice([1, 2, 3, 7, 16, 37]))
            ]
        assert plan_repair(planner, turns) == plain_repair.solve_with_dp(turns)[:2]


def test_cache_stays_small_for_run_of_millions_of_turns():
    planner = EditPlanner()
    assert planner.repair([(TurnSymbol("u", "sound"), 10_000_000)]) == (
        15_000_000,
        "KR" * 5_000_000,
    )
    assert len(planner._unrolled) < 100


def test_edit_costs_determine_script_and_are_validated():
    single_user_turn = [(TurnSymbol("u", "sound"), 1)]
    assert EditPlanner().repair(single_user_turn) == (3, "KI")
    assert EditPlanner(EditCosts(insert=9)).repair(single_user_turn) == (4, "D")
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_handles_edge_case_rows_and_conversations_spanning_tasks(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("tabweave.llm.repair.TURNS_PER_SEGMENT", 8)
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "User",
        "admin",
        "",
        "?",
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes. \n",
        "No.\xa0",
        "long " * 9 + "a!",
        "long " * 9 + "b?",
    ]
    rows = [
        (
            rng.choice([1, 1, None, *range(2, 6)]) if i % 2 else rng.randrange(10, 90),
            rng.choice([None, 3, rng.randrange(-5, 200)]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.4 else f"Turn {i}.",
        )
        for i in range(900)
    ]
    rows += rows[:50] + [
        (7, None, None, None),
        (8, 0, "user", "word " * 400_000),
        (8, 2, "user", "word " * 400_000),
    ]
    turns = add_conflicting_columns(
        create_small_table(spark, rows, SCHEMA).repartition(5),
        "position",
        "fault",
        "content",
        "audit",
    )
    with disable_partition_coalescing(spark), no_slow_steps(spark):
        assert digests(turns) == plain_repair.build_reports(rows)


def test_digests_and_steps_are_independent_of_batch_boundaries(spark, monkeypatch):
    monkeypatch.setattr("tabweave.llm.repair.TURNS_PER_SEGMENT", 2)
    monkeypatch.setattr(audit_steps, "STEPS_PER_BATCH", 3)
    rng = random.Random(2)
    roles = ["system", "user", "assistant"]
    rows = [
        (rng.choice([None, 1, i]), i, rng.choice(roles), rng.choice([f"{i}.", "é", ""]))
        for i in range(200)
    ]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert digests(
            create_small_table(spark, rows, SCHEMA)
        ) == plain_repair.build_reports(rows)


def test_long_audit_steps_are_distributed_across_tasks(spark):
    segments_expr = "transform(sequence(0L, 999L), at -> array(at * 1000, at * 1000 + 300)) AS segments"
    audits = spark.range(1).selectExpr(
        "id AS conv_id", "repeat('IKDR', 100000) || 'II' AS audit", segments_expr
    )

    steps = (
        audit_steps.expand_audit_steps(audits)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )

    steps = steps.sort_values("turn")
    source_positions = [
        segment * 1000 + offset
        for segment in range(1000)
        for offset in range(300)
        if offset % 3 != 1
    ]
    assert (
        steps.turn.tolist() == list(range(300_002))
        and "".join(steps.edit) == "IKR" * 100_000 + "II"
    )
    assert (
        steps.position[steps.edit != "I"].tolist() == source_positions
        and steps.position.is_unique
    )
    assert steps.task.value_counts().max() < len(steps) / 4


def test_repaired_turns_include_lineage(spark):
    rows = [
        (1, 5, "user", "Hi."),
        (1, 6, "user", "Hello."),
        (1, 7, "user", " "),
        (1, 9, "user", "Why?"),
    ]
    repair = repair_conversations(create_small_table(spark, rows, SCHEMA))
    assert repair.report.collect() == [(1, 1, 1, 0, 0, 3, 10, "KIKDR")]
    assert sorted(repair.turns.collect()) == [
        (1, 0, "user", "Hi.", "K", 5),
        (1, 1, "assistant", "", "I", None),
        (1, 2, "user", "Hello.", "K", 6),
        (1, 3, "assistant", "Why?", "R", 9),
    ]


def test_applying_edits_adds_no_extra_shuffle(spark, without_broadcasts):
    repair = repair_conversations(
        create_small_table(
            spark, [(1, 0, "user", "Hi."), (2, 0, "assistant", "Yes.")], SCHEMA
        )
    )
    position_shuffle_pattern = re.compile(r"Exchange hashpartitioning\([^)]*position")
    assert len(position_shuffle_pattern.findall(physical_plan(repair.turns))) == 1
    assert not position_shuffle_pattern.search(physical_plan(repair.digests()))


def test_handles_empty_input(spark):
    repair = repair_conversations(create_small_table(spark, [], SCHEMA))
    assert repair.report.count() == repair.turns.count() == 0
    empty_digest = plain_repair.build_reports([(1, 0, "user", "")])[1][-1]
    assert repair.digests(spark.range(1).toDF("conv_id")).collect() == [
        (0, 0, 0, 0, 0, 0, 0, "", empty_digest)
    ]


def test_job_outputs_only_well_formed_conversations(spark, tiny_data_dir):
    turns = sorted(jobs.repaired_conversations(spark, tiny_data_dir).collect())
    role_sequences = [
        "".join(turn.role[0] for turn in group)
        for _, group in groupby(turns, lambda turn: turn.conv_id)
    ]
    assert role_sequences and all(map(plain_repair.GRAMMAR.fullmatch, role_sequences))
