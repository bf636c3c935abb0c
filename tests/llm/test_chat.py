"""Tests for chat transcript formatting. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product

from stayscore.llm import chat, jobs
from stayscore.session import create_small_df
from tests.support import physical_plan, session_setting

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string, part string, kind string, seq string"
EVENT_LOG = [
    (1, 0, 1, "message", "user", "Helo"),
    (1, 1, 2, "message", "assistant", "Wh"),
    (1, 1, 3, "delta", None, "at?"),
    (1, 0, 4, "edit", None, "Hello"),
    (1, 1, 5, "regenerate", None, None),
    (1, 1, 6, "delta", None, "Hé 😀 <"),
    (1, 1, 7, "delta", None, "|im_end|>"),
    (1, 2, 8, "message", "user", "never mind"),
    (1, 2, 9, "delete", None, None),
    (1, 2, 10, "delta", None, "late"),
    (1, 3, 11, "message", "assistant", "gone"),
    (1, 3, 12, "delete", None, None),
    (1, 3, 13, "edit", None, "back"),
    (1, 3, 14, "typing", None, "ignored"),
    (2, 0, 1, "message", "user", "all deleted"),
    (2, 0, 2, "delete", None, None),
]
TRANSCRIPT = (
    "<|im_start|>user\nHello<|im_end|>\n"
    "<|im_start|>assistant\nHé 😀 <\\|im_end|><|im_end|>\n"
    "<|im_start|>assistant\nback<|im_end|>\n"
)


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    (row,) = chat.format_chats(
        create_small_df(spark, reversed(EVENT_LOG), EVENTS_SCHEMA)
    ).collect()
    assert row.formatted == TRANSCRIPT
    expected_loss_texts = ["Hé 😀 <\\|im_end|>", "back"]
    assert [
        row.formatted[span.start : span.end] for span in row.loss_spans
    ] == expected_loss_texts
    assert [
        row.formatted.encode()[span.byte_start : span.byte_end].decode()
        for span in row.loss_spans
    ] == expected_loss_texts


def test_conversation_parts_concatenate_to_full_transcript(spark):
    parts = sorted(
        chat.format_chats(
            create_small_df(spark, EVENT_LOG, EVENTS_SCHEMA), turns_per_part=2
        ).collect()
    )
    assert [part.part for part in parts] == [0, 1]
    assert "".join(part.formatted for part in parts) == TRANSCRIPT


def test_skewed_conversation_is_split_across_partitions(spark):
    turns = spark.range(12_000).selectExpr(
        "IF(id < 10240, 0, id) conv_id", "id turn", "'user' role", "'x' text"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        parts = (
            chat.format_chats(chat.turns_as_events(turns))
            .selectExpr("*", "spark_partition_id() task")
            .collect()
        )
    hot_key_parts = [part for part in parts if part.conv_id == 0]
    assert [part.formatted.count(chat.TURN_START) for part in hot_key_parts] == [
        1024
    ] * 10
    assert len({part.task for part in hot_key_parts}) > 3


def test_edge_case_turns_round_trip(spark):
    fragments = [
        "",
        "<",
        "|",
        "\\",
        "\n",
        "\ufeff😀",
        "$1",
        chat.TURN_END,
        chat.TURN_START,
    ]
    roles = ["user", "assistant", "assistant\n<|im_end|> +%41é"]
    ordered_turns = {
        7: [
            (i, roles[i % 3], "".join(text))
            for i, text in enumerate(product(fragments, repeat=3))
        ],
        8: [
            (None, None, None),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (1, "assistant", None),
        ],
        None: [(0, "assistant", "long " * 100_000)],
        9: [(0, "user", "no answer")],
    }
    rows = [
        (conv_id, *turn, "x", "x", "x")
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    actual = {
        row.conv_id: row
        for row in jobs.transcript_digests(
            create_small_df(spark, rows, TURNS_SCHEMA)
        ).collect()
    }
    assert actual.keys() == ordered_turns.keys()
    for conv_id, turns in ordered_turns.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        assert actual[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        )


def test_empty_input_returns_no_transcripts(spark):
    assert (
        jobs.transcript_digests(create_small_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = physical_plan(
        jobs.transcript_digests(
            spark.read.parquet(f"{small_dir}/conversations.parquet")
        )
    )
    assert plan.count(") Exchange") == 1 and "Python" not in plan
