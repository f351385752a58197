"""Tests for chat windows: token budgets, loss masks and exact round trips, on synthetic turns."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopsignals.llm.chat import format_chats, parse_windows
from shopsignals.llm.queries import chat_round_trip, read_table
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_executed_plan, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### user:\n",
    "</turn>",
    "</tu",
    "rn>",
    "\\b",
    "\\h",
    "n",
    ":\n",
    "🙂 ok ",
]


@pytest.fixture(params=[2, 1000])
def any_length(request, monkeypatch, configure):
    """Run a test twice: with conversations split across tasks, and with each in a single task."""
    monkeypatch.setattr("shopsignals.llm.chat.TASK_TURNS", request.param)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def expected_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in chats.items():
        messages = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_splits_conversation_into_expected_windows(spark):
    messages = [
        ("system", "s", 2),
        ("user", "a", 4),
        ("assistant", "b", 4),
        ("user", "c", 2),
    ]
    messages += [
        ("assistant", "d", 3),
        ("user", "e", 1),
        ("assistant", "f", 9),
        ("user", "g", 50),
    ]
    turns_df = make_df(
        spark,
        f"{TURN_SCHEMA}, cost int",
        [(1, i, *turn) for i, turn in enumerate(messages)],
    )
    windows_df = format_chats(
        turns_df, 12, 3, count_tokens=lambda rendered: F.col("cost")
    )

    def render_turns(letters):
        return "".join(
            f"### {role}:\n{text}</turn>\n"
            for role, text, _ in messages
            if text in letters
        )

    expected = [
        (0, render_turns("sabc"), 12, 0, "b", False),
        (12, render_turns("scde"), 8, len(render_turns("sc")), "d", False),
        (16, render_turns("sef"), 12, len(render_turns("se")), "f", False),
        (25, render_turns("sg"), 52, len(render_turns("s")), "", True),
    ]
    columns = ["position", "text", "n_tokens", "new_from", "loss_text", "over_budget"]
    assert_rows_equal(parse_windows(windows_df).select(columns), expected)
    assert "Python" not in get_executed_plan(
        windows_df
    ) and "Arrow" not in get_executed_plan(windows_df)


def test_windows_keep_system_prompt_and_max_history_within_token_budget(
    spark, any_length
):
    rng = random.Random(4)
    token_counts = [
        rng.choice([1, 3, 8, 20, 45, 95]) if turn else 10 for turn in range(400)
    ]
    roles = [
        "system",
        *(rng.choice(["user", "assistant", "system"]) for _ in token_counts[1:]),
    ]
    rows = [
        (1, turn - 30, roles[turn], str(turn), n_tokens)
        for turn, n_tokens in enumerate(token_counts)
    ]
    turns_df = make_df(spark, f"{TURN_SCHEMA}, cost int", rng.sample(rows, len(rows)))
    windows_df = parse_windows(
        format_chats(turns_df, 100, 25, count_tokens=lambda _: F.col("cost"))
    )
    next_turn = 0
    for window in windows_df.orderBy("position").collect():
        window_turns = [
            int(line.removesuffix("</turn>")) for line in window.text.split("\n")[1::2]
        ]
        new_turns = [int(turn.text) for turn in window.turns]
        assert new_turns == list(range(next_turn, next_turn + len(new_turns)))
        assert window_turns == [0, *range(window_turns[1], new_turns[-1] + 1)]
        assert window.n_tokens == sum(token_counts[turn] for turn in window_turns)
        assert window.n_tokens <= 100 or (window.over_budget and len(window_turns) == 2)
        history_tokens = sum(token_counts[window_turns[1] : next_turn])
        prev_turn_tokens = token_counts[window_turns[1] - 1]
        assert history_tokens <= 25
        assert (
            window_turns[1] == 1
            or history_tokens + prev_turn_tokens > 25
            or window.n_tokens + prev_turn_tokens > 100
        )
        assert window.loss_text == "".join(
            str(turn) for turn in new_turns if roles[turn] == "assistant"
        )
        next_turn += len(new_turns)
    assert next_turn == len(token_counts)


def test_round_trip_preserves_delimiters_and_edge_case_rows(spark, any_length):
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "assistant", None, "a:\n### b</turn>\n\\n"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(300))),
        )
        for conv_id in [None, *range(12)]
        for turn in [*range(25), 3, None, None, 5000, -(2**63)]
    ]
    rows += [rows[0], (20, 0, "assistant", None), (21, 0, "system", "alone")]
    rows += [(22, turn, role, "long " * 200_000) for turn, role in enumerate(roles[:3])]
    colliding_columns = {
        name: F.lit("x") for name in ("slice", "tokens", "start", "system", "position")
    }
    result_df = chat_round_trip(
        make_df(spark, TURN_SCHEMA, rows).withColumns(colliding_columns)
    )
    assert_rows_equal(result_df.select(result_df.columns[:5]), expected_digests(rows))
    assert result_df.filter("n_windows > 1").count() > 12


def test_handles_empty_input(spark):
    assert_rows_equal(chat_round_trip(make_df(spark, TURN_SCHEMA, [])), [])


def test_sample_conversations_round_trip_with_one_shuffle(spark, sample_corpus):
    turns_df = read_table(spark, sample_corpus, "conversations")
    result_df = chat_round_trip(turns_df)
    assert get_executed_plan(result_df).count("Exchange") == 1
    assert_rows_equal(
        result_df.select(result_df.columns[:5]),
        expected_digests(collect_rows(turns_df)),
    )
