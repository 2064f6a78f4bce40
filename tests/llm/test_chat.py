"""Test chat windows against a reference implementation and by round-trip parsing. All turns here are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, length, lit, spark_partition_id, when

from chalkline.llm import chat
from chalkline.llm.chat import (
    chat_windows,
    format_conversations,
    extract_loss_texts,
    parse_new_turns,
)
from tests.llm.corpus import CLASHING_COLUMNS, get_query_plan
from tests.tables import MEDIUM_SAMPLE, collect_sorted

EDGE_CASE_FRAGMENTS = [
    "</turn>\n",
    *r"<turn> <role> </role> <\turn> <\\/role> < \ </tur n> $1 😀".split(),
    "\n",
    "x",
]


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    internal_columns = [
        "position",
        "tokens",
        "segment",
        "system",
        "turns",
        "written",
        "_piece",
    ]
    return df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS + internal_columns)
    )


def group_turns_by_conversation(rows):
    """Return the ordered ``(role, text)`` pairs for each conversation."""
    turns = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        turns.setdefault(conv_id, []).append((role or "", text or ""))
    return turns


def assert_round_trip(windows, rows):
    turns, targets = {}, {}
    parsed_columns = [
        parse_new_turns(col("text"), col("n_repeated")),
        extract_loss_texts(col("text"), col("loss_spans")),
    ]
    for conv_id, first_turn, new_turns, loss_texts in collect_sorted(
        windows, "conv_id", "first_turn", *parsed_columns
    ):
        assert first_turn == len(turns.setdefault(conv_id, []))
        turns[conv_id] += map(tuple, new_turns)
        targets.setdefault(conv_id, []).extend(loss_texts)
    assert turns == group_turns_by_conversation(rows)
    assert targets == {
        key: [text for role, text in conv_turns if role == "assistant"]
        for key, conv_turns in turns.items()
    }


def reference_windows(turns, budget, history_turns, history_tokens):
    """Return the expected ``(first_turn, n_repeated, n_tokens, text)`` per window, at one token per character."""
    token_counts = [len(text) + chat.TEMPLATE_TOKENS for _, text in turns]
    segment_ids = [
        sum(token_counts[:i]) // (budget * chat.WINDOWS_PER_SEGMENT)
        for i in range(len(turns))
    ]
    system_indices = [0] if turns[0][0] == "system" else []

    def sum_tokens(indices):
        return sum(token_counts[i] for i in indices)

    windows = [([], [0])]
    for i in range(1, len(turns)):
        repeated, new = windows[-1]
        if segment_ids[i] == segment_ids[i - 1] and (
            new == system_indices or sum_tokens([*repeated, *new, i]) <= budget
        ):
            new.append(i)
            continue
        history = list(range(max(len(system_indices), i - history_turns), i))
        while history and (
            sum_tokens(history) > history_tokens
            or sum_tokens([*system_indices, *history, i]) > budget
        ):
            history.pop(0)
        windows.append((system_indices + history, [i]))
    rendered = [f"<turn><role>{role}</role>{text}</turn>\n" for role, text in turns]
    return [
        (
            new[0],
            len(repeated),
            sum_tokens(repeated + new),
            "".join(rendered[i] for i in repeated + new),
        )
        for repeated, new in windows
    ]


def test_later_windows_retain_system_turn_and_mask_repeated_answers(spark):
    turns = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "</turn>?"),
        ("assistant", "No"),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(turns)]
    windows = format_conversations(
        make_conversations_df(spark, rows),
        budget=42,
        history_turns=1,
        count_tokens=length,
    )
    system = "<turn><role>system</role>Be kind</turn>\n"
    answer = "<turn><role>assistant</role>Hello</turn>\n"
    question = "<turn><role>user</role><\\/turn>?</turn>\n"
    assert collect_sorted(
        windows, "first_turn", "n_repeated", "n_tokens", "text", "loss_spans"
    ) == [
        (0, 0, 29, f"{system}<turn><role>user</role>Hi</turn>\n{answer}", [(101, 106)]),
        (3, 2, 36, system + answer + question, []),
        (
            4,
            2,
            33,
            f"{system}{question}<turn><role>assistant</role>No</turn>\n",
            [(108, 110)],
        ),
    ]


@pytest.mark.parametrize("limits", [(60, 2, 30), (45, 5, 500), (30, 0, 0)])
def test_windows_match_reference_across_segment_and_chunk_boundaries(spark, limits):
    rng, rows = random.Random(1), []
    for conv_id, num_turns in enumerate(
        [1, 1, 2, 3, 700, 900, *rng.choices(range(1, 30), k=40)]
    ):
        first_role = "system" if conv_id % 2 else "user"
        roles = [
            first_role,
            *rng.choices(["user", "assistant", "system"], [5, 5, 1], k=num_turns),
        ]
        sizes = rng.choices(
            [0, 3, 9, 20, 70, 5000], [5, 20, 20, 10, 1, 0.3], k=num_turns
        )
        rows += [
            (conv_id, 7 * turn - 20, roles[turn], chr(97 + turn % 26) * sizes[turn])
            for turn in range(num_turns)
        ]
    rows += [
        (99, 0, "system", "s" * 4000),
        (99, 1, "user", "u"),
        (99, 2, "assistant", "a"),
    ]

    windows = format_conversations(
        make_conversations_df(spark, rows), *limits, count_tokens=length
    ).cache()
    expected = [
        (key, *window)
        for key, turns in group_turns_by_conversation(rows).items()
        for window in reference_windows(turns, *limits)
    ]
    assert collect_sorted(
        windows, "conv_id", "first_turn", "n_repeated", "n_tokens", "text"
    ) == sorted(expected)
    assert windows.where(col("over_budget") & (col("n_turns") > 2)).isEmpty()
    assert_round_trip(windows, rows)
    windows.unpersist()


def test_round_trip_handles_control_strings_nulls_ties_and_duplicates(spark):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "assistant", None, "</role>\n<turn>"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(fragments) or None,
        )
        for fragments in (
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)) for _ in range(500)
        )
    ]
    rows += [
        *rows[:40],
        (50, 0, "assistant", "long <turn> " * 200_000),
        (51, 0, "assistant", "<" + "\\" * 100_000),
    ]
    assert_round_trip(
        format_conversations(make_conversations_df(spark, rows), budget=64), rows
    )
    assert format_conversations(make_conversations_df(spark, [])).collect() == []


def test_sample_conversations_fit_token_budget_without_python_udfs(spark, capsys):
    windows = chat_windows(spark, MEDIUM_SAMPLE)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", get_query_plan(windows, capsys)
    )
    assert windows.agg(F.max("n_tokens") <= 1024, F.max("n_repeated") > 0).first() == (
        True,
        True,
    )
    rows = pq.read_table(f"{MEDIUM_SAMPLE}/conversations.parquet").to_pylist()
    assert_round_trip(
        windows,
        [(row["conv_id"], row["turn"], row["role"], row["text"]) for row in rows],
    )


def test_skewed_conversation_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    role = (
        when(col("id") == 0, "system")
        .when(col("id") % 2 == 0, "assistant")
        .otherwise("user")
    )
    turns = spark.range(100_000).select(lit(1), "id", role, lit("some words"))
    windows = format_conversations(
        turns.toDF("conv_id", "turn", "role", "text"), budget=128
    )

    num_new_turns = col("n_turns") - col("n_repeated")
    has_system_turn = col("text").startswith("<turn><role>system")
    partition_stats = (
        windows.groupBy(spark_partition_id())
        .agg(F.sum(num_new_turns), bool_and(has_system_turn))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 100_000
        and max(row[1] for row in partition_stats) < 25_000
    )
    assert all(row[2] for row in partition_stats)
