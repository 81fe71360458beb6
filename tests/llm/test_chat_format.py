"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from alertloom.llm.chat_format import (
    CONTROL_STRINGS,
    TokenBudget,
    digest_conversations,
    format_windows,
    parse_windows,
)
from alertloom.llm.corpus import read_table
from alertloom.operators.timeline import SLICE_ROWS_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    random_text,
    has_no_python_udfs,
    read_sample_rows,
)


def conversations(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.selectExpr(
        "*", "1 AS block", "1 AS tokens", "1 AS window", "1 AS _hash"
    )


def compute_expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript, len(loss_text), loss_digest


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", r"😀\ </turn>")]
    window = format_windows(conversations(spark, rows)).first()
    assert (
        window.text
        == "<turn>user<text>hi</turn>\n<turn>assistant<text>😀\\\\ <\\/turn></turn>\n"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [r"😀\\ <\/turn>"]


def test_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "<\\",
        "turn>",
        "\n",
        "%s",
        "$1",
        "😀",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            conv_id,
            rng.choice([None, *range(30)]),
            role,
            rng.choice([make_adversarial_text(), *EDGE_CASE_TEXTS]),
        )
        for conv_id in (None, -7, 3)
        for role in [
            "system",
            "user",
            "assistant",
            "assistant",
            None,
            make_adversarial_text(),
        ]
        * 6
    ]
    rows += [(4, turn, "assistant", make_adversarial_text()) for turn in range(100)]
    rows += [
        *rows[:9],
        (5, 0, "assistant", random_text(0, 60_000)),
        (6, 0, "system", random_text(0, 500)),
    ]
    rows += [(6, 1, "user", "a"), (6, 2, "assistant", "b"), (7, 0, "system", None)]
    windows = format_windows(conversations(spark, rows), TokenBudget(90, 30, 2))
    assert has_no_python_udfs(digest_conversations(windows))
    assert to_sorted_tuples(
        row[:5] for row in digest_conversations(windows).collect()
    ) == to_sorted_tuples(compute_expected_digests(rows))


@pytest.mark.parametrize("slice_rows", ["1000", "20"])
def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    spark, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(1)
    budget = TokenBudget(tokens=120, history_tokens=40, history_turns=3)
    turns = [("system", "be brief")] + [
        (
            ("user", "assistant")[n % 2],
            f"{n}".ljust(rng.choice([3, 5, 9, 30, 70, 150]), "."),
        )
        for n in range(200)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    formatted = format_windows(conversations(spark, rows), budget, F.length("text"))
    windows = parse_windows(formatted).orderBy("first_turn").collect()

    def count_tokens(selected_turns):
        return sum(len(text) + 5 for _, text in selected_turns)

    assert [tuple(turn) for window in windows for turn in window.turns] == turns
    for window in windows:
        first_turn, new_turns = window.first_turn, list(map(tuple, window.turns))
        system = turns[: min(first_turn, 1)]
        history = turns[max(first_turn - 3, 1) : first_turn]
        while history and (
            count_tokens(history) > 40
            or count_tokens(system + history + new_turns) > 120
        ):
            history = history[1:]
        rendered_turns = system + history + new_turns
        assert window.text == "".join(
            f"<turn>{role}<text>{text}</turn>\n" for role, text in rendered_turns
        )
        assert window.n_tokens == count_tokens(rendered_turns)
        assert window.over_budget == (count_tokens(rendered_turns) > 120)
        assert len(new_turns) == 1 or not window.over_budget
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]
    assert {window.n_repeated for window in windows} == {0, 1, 2, 3, 4}


def test_empty_input(spark):
    assert (
        digest_conversations(format_windows(conversations(spark, []))).collect() == []
    )


def test_sample_conversations_round_trip(spark, corpus_dir):
    actual = digest_conversations(
        format_windows(read_table(spark, corpus_dir, "conversations"))
    )
    rows = [
        tuple(row.values()) for row in read_sample_rows(corpus_dir, "conversations")
    ]
    assert to_sorted_tuples(row[:5] for row in actual.collect()) == to_sorted_tuples(
        compute_expected_digests(rows)
    )
