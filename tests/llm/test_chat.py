"""All chat turns in this module are synthetic test data."""

import random
from contextlib import redirect_stdout
from hashlib import sha256
from io import StringIO

from tests.llm.support import with_conflicting_columns
from venuemill.llm.chat import (
    audit_conversations,
    events_from_turns,
    fold_events,
    format_conversations,
)
from venuemill.llm.chat_template import CONTROL_STRINGS, parse_turns, unescape

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_folded_messages(spark, events):
    events_df = spark.createDataFrame(
        random.Random(0).sample(events, len(events)), EVENTS_SCHEMA
    )
    messages_df = fold_events(
        with_conflicting_columns(events_df, "at reset first_seq")
    ).orderBy("conv_id", "first_seq", "message_id")
    return [(row.role, row.text) for row in messages_df.collect()]


def test_fold_events_applies_deltas_edits_regenerations_and_deletions(spark, any_scale):
    events = [
        (1, 1, 9, "start", "user", "Helo"),
        (1, 2, 5, "start", "assistant", ""),
        (1, 3, 5, "delta", None, "Wrong"),
        (1, 4, 9, "edit", None, "Hello"),
        (1, 5, 5, "regenerate", None, None),
        (1, 6, 5, "delta", None, "ha"),
        (1, 6, 5, "delta", None, "ha"),
        (1, 7, 5, "delta", None, "ha"),
        (1, 8, 6, "start", "user", "withdrawn"),
        (1, 9, 6, "delete", None, None),
        (1, 10, 6, "delta", None, "late"),
        (1, 11, 7, "start", "user", "first"),
        (1, 12, 7, "delete", None, None),
        (1, 13, 7, "edit", None, "restored"),
        (1, 14, 7, "typing", None, "skipped"),
        (1, 15, 7, None, None, "skipped"),
    ]
    assert collect_folded_messages(spark, events) == [
        ("user", "Hello"),
        ("assistant", "haha"),
        ("user", "restored"),
    ]


def test_fold_events_handles_nulls_and_ties(spark):
    events = [
        (None, None, None, "delta", None, "a"),
        (None, 1, None, "delta", None, "b"),
        (2, 1, 1, "delta", None, "y"),
        (2, 1, 1, "delta", None, "x"),
        (2, 1, 1, "start", "user", "old"),
        (2, 1, 1, "edit", None, "new"),
    ]
    assert collect_folded_messages(spark, events) == [("", "ab"), ("user", "newxy")]


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (1, 0, "system", "Be 😀"),
        (1, 1, "user", "a\\b </s>"),
        (1, 2, "assistant", "[INST]"),
        (1, 3, "tool", "4"),
    ]
    (row,) = format_conversations(
        events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA))
    ).collect()
    assert (
        row.formatted
        == r"[SYSTEM]Be 😀[/SYSTEM][INST]a\b <\/s>[/INST][ANSWER][\INST]</s>[ROLE]tool[TURN]4[/TURN]"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"[\INST]"
    ]


def test_adversarial_texts_and_long_conversations_round_trip(spark, any_scale):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<[\\\\\n$1😀",
        r"<\/s>",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", "[TURN]", "<"]
    turns = [
        *((rng.choice(roles), generate_adversarial_text()) for _ in range(300)),
        ("assistant", "long " * 100_000),
    ]
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    formatted_df = format_conversations(
        events_from_turns(with_conflicting_columns(turns_df, "row position")),
        max_turns=7,
    )
    parts = formatted_df.orderBy("part").collect()
    assert (
        len(parts) == 43
        and [turn for part in parts for turn in parse_turns(part.formatted)] == turns
    )
    answers = [text for role, text in turns if role == "assistant"]
    assert [
        unescape(part.formatted[start:end])
        for part in parts
        for start, end in part.loss_spans
    ] == answers
    assert audit_conversations(formatted_df).first().asDict() == {
        "conv_id": 1,
        "n_turns": len(turns),
        "turns_sha256": sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len("".join(answers)),
        "loss_sha256": sha256("".join(answers).encode()).hexdigest(),
        "formatted_chars": sum(len(part.formatted) for part in parts),
    }


def test_formatting_handles_nulls_ties_and_duplicate_turns(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
    ]
    (row,) = format_conversations(
        events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA))
    ).collect()
    assert list(parse_turns(row.formatted)) == [
        ("", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_unskewed_conversations_require_one_shuffle(spark):
    turns_df = spark.createDataFrame(
        [(i % 5, i, "user", "hi") for i in range(50)], TURNS_SCHEMA
    )
    audit_df = audit_conversations(format_conversations(events_from_turns(turns_df)))
    with redirect_stdout(StringIO()) as plan:
        audit_df.explain()
    assert plan.getvalue().count("Exchange") == 1
    assert [row.n_turns for row in audit_df.collect()] == [10] * 5


def test_formatting_handles_skewed_conversation_sizes(spark, any_scale):
    turns = [(0, i // 2, "user", str(i % 3)) for i in range(200)]
    turns += [(i, 0, "assistant", "alone") for i in range(1, 20)]
    formatted_df = format_conversations(
        events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA)), max_turns=16
    )
    parts = formatted_df.orderBy("conv_id", "part").collect()
    parsed_turns = [
        (part.conv_id, *turn) for part in parts for turn in parse_turns(part.formatted)
    ]
    assert parsed_turns == [
        (conv_id, role, text) for conv_id, _, role, text in sorted(turns)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(
                events_from_turns(spark.createDataFrame([], TURNS_SCHEMA))
            )
        ).collect()
        == []
    )
