"""Tests that chat events are merged into the correct messages and round-trip through rendering.

All conversations are synthetic.
"""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm import jobs
from tenderlake.llm.chat import (
    Template,
    turns_to_events,
    format_conversations,
    audit_formatted_conversations,
)
from tests.llm.corpus import physical_plan, read_rows
from tests.support.tables import assert_same_rows, records

EVENTS = pa.schema(
    dict.fromkeys(["conv_id", "turn", "message_id", "seq"], pa.int64())
    | dict.fromkeys(["kind", "role", "text", "stretch"], pa.string())
)
MARKUP = st.lists(
    st.sampled_from(["<turn>", "<text>", "</turn>", *"<\\/>\n", "turn"])
).map("".join)


def expected_digests(rows):
    """Yield the expected audit row for each conversation in a table of completed turns."""

    def sort_key(row):
        return row["turn"] is None, row["turn"], row["role"] or "", row["text"] or ""

    for conv_id in {row["conv_id"] for row in rows}:
        turns = [
            key[2:]
            for key in sorted(
                sort_key(row) for row in rows if row["conv_id"] == conv_id
            )
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(full_text.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(MARKUP, MARKUP), max_size=4))
def test_template_escapes_delimiters_in_role_and_text(turns):
    template = Template()
    formatted = "".join(segment for turn in turns for segment in template.render(*turn))
    assert template.parse(formatted) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize("start", ["", "<", "<\\a", "<text>x", "<a<"])
def test_rejects_ambiguous_template(start):
    with pytest.raises(ValueError):
        Template(turn_start=start)


def test_applies_out_of_order_deltas_edits_and_regenerations(table):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 0, 0, 9, "edit", None, "Hello </turn>"),
        (1, 1, 0, 2, "delta", "assistant", "Wrong"),
        (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "😀 ha"),
        (1, 1, 0, 5, "delta", None, "ha"),
        (1, 1, 0, 5, "delta", None, "ha"),
        (1, 1, 0, 6, "delta", None, "ha"),
        (1, 1, 0, 7, "typing", "user", "..."),
        (1, 1, 0, None, "delta", None, "!"),
        (1, 2, 0, 1, "message", "user", "Withdrawn"),
        (1, 2, 0, 2, "delete", None, None),
        (1, 2, 0, 3, "delta", None, "late"),
        (1, 3, None, 1, "delta", "assistant", "Dra"),
        (1, 3, None, 2, "edit", None, "Bye"),
        (1, 3, None, 3, "delta", None, "ft"),
        (2, 0, 0, 1, None, "user", "No kind"),
        (None, None, 0, 1, "message", None, None),
    ]
    random.Random(0).shuffle(events)
    events_df = table(
        [dict(zip(EVENTS.names, event)) for event in events], "events", EVENTS
    )
    formatted = format_conversations(events_df)
    assert physical_plan(formatted).count("Exchange") == 1
    rows = {row["conv_id"]: row for row in records(formatted)}
    assert {conv_id: row["text"] for conv_id, row in rows.items()} == {
        1: "<turn>user<text>Hello <\\/turn></turn><turn>assistant<text>😀 hahaha!</turn>"
        "<turn>assistant<text>Bye</turn>",
        None: "<turn><text></turn>",
    }
    loss_texts = [
        rows[1]["text"][span["start"] : span["end"]] for span in rows[1]["loss_spans"]
    ]
    assert loss_texts == ["😀 hahaha!", "Bye"]


def test_splits_long_conversation_with_ties_and_nulls_across_rows(table, harsh):
    rng = random.Random(1)
    texts = [None, "", "\\", "<turn>user<text>", "é\n", "long " * 5_000]
    rows = [
        {
            "conv_id": rng.choice([1, 1, 1, 2, 3]),
            "turn": rng.choice([None, *range(-5, 60)]),
            "role": rng.choice([None, "user", "assistant", "assistant"]),
            "text": rng.choice(texts),
        }
        for _ in range(400)
    ]
    events_df = turns_to_events(table(rows + rows[:20], "turns", EVENTS))
    formatted = format_conversations(events_df, row_chars=200)
    assert formatted.filter("conv_id = 1").count() > 10
    assert_same_rows(
        audit_formatted_conversations(formatted).drop("formatted_chars"),
        expected_digests(rows + rows[:20]),
    )


@pytest.mark.parametrize("conditions", ["harsh", "no_broadcasts"])
def test_long_or_sparse_conversation_is_one_row_by_default(table, request, conditions):
    request.getfixturevalue(conditions)
    turns_by_conv = {
        1: [0, 1, 1],
        2: [1_023, 1_024],
        3: [None],
        4: [10**12, 10**15],
        5: [0, None],
    }
    rows = [
        {
            "conv_id": conv_id,
            "turn": turn,
            "role": "assistant",
            "text": f"answer {9 - i}",
        }
        for conv_id, conv_turns in (
            turns_by_conv | {None: [0, 8], 6: range(3_000)}
        ).items()
        for i, turn in enumerate(conv_turns)
    ]
    rows.append({"conv_id": 1, "turn": -1, "role": "user", "text": "long " * 400_000})
    formatted = format_conversations(turns_to_events(table(rows, "turns", EVENTS)))
    assert formatted.select("is_whole").collect() == [(True,)] * 7
    assert_same_rows(
        audit_formatted_conversations(formatted).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_row_splitting_keeps_prompt_and_response_together(table):
    roles = [
        "system",
        "user",
        "assistant",
        "assistant",
        "user",
        "user",
        "assistant",
        "user",
    ]
    rows = [
        {"conv_id": conv_id, "turn": turn, "role": role, "text": "words"}
        for conv_id, conv_roles in {1: roles, 2: roles[:4]}.items()
        for turn, role in enumerate(conv_roles)
    ]
    formatted = format_conversations(
        turns_to_events(table(rows, "turns", EVENTS)), row_chars=1
    )
    starts = sorted(formatted.select("conv_id", "turn", "is_whole").collect())
    assert starts == [(1, 0, False), (1, 4, False), (1, 7, False), (2, 0, True)]


def test_round_trip_on_sample_data(spark, sample):
    events_df = turns_to_events(
        spark.read.parquet(f"{sample.path}/conversations.parquet")
    )
    result = jobs.build_chat_report(events_df).drop("formatted_chars")
    assert_same_rows(result, expected_digests(read_rows(sample.path, "conversations")))


def test_empty_event_log_returns_no_rows(table):
    assert (
        audit_formatted_conversations(
            format_conversations(table([], "events", EVENTS))
        ).collect()
        == []
    )
