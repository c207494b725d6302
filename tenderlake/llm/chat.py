"""Build training text and loss masks from a chat event log.

The log has the columns `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. Messages
are ordered by turn and then by ID. Each is reconstructed by replaying its events in `seq` order:

    message      starts the message with the event's text
    delta        appends streamed text
    regenerate   discards the current text and restarts with the event's text
    edit         replaces the text; deltas still in flight are ignored
    delete       removes the message, unless a later non-delta event restores it

The log is shuffled once, then replayed and rendered in a single pass over the sorted events. To
mitigate skew, conversations with very many events are first compacted in parallel across all tasks.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlake.operators.skew import fits_broadcast, find_hot_keys, key_hash
from tenderlake.sources.folders import materialize

_BATCH_CHARS = 4_000_000
_BATCH_ROWS = 10_000

_EVENTS_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "turn", "message_id", "seq"], pa.int64())
    | dict.fromkeys(["kind", "role", "text"], pa.string())
)
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "message_id": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "is_whole": pa.bool_(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Template:
    """Chat template that defines the delimiters around a turn's role and text.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first
    character of any delimiter, so unescaped delimiters in the output always come from the template.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self):
        delimiters = astuple(self)
        first_chars = {d[:1] for d in delimiters}
        tail_chars = set("".join(d[1:] for d in delimiters))
        prefix_matches = sum(
            d.startswith(other) for d in delimiters for other in delimiters
        )
        too_short = min(map(len, delimiters)) < 2
        if (
            too_short
            or "\\" in first_chars | tail_chars
            or first_chars & tail_chars
            or prefix_matches > len(delimiters)
        ):
            raise ValueError(
                "Control strings need two characters and no backslash. None may begin with "
                "another, or hold the first character of any in a later place."
            )

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, astuple(self))))

    def escape(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\")
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as a (prefix, escaped text, suffix) tuple."""
        prefix = f"{self.turn_start}{self.escape(role)}{self.text_start}"
        return prefix, self.escape(text), self.turn_end

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into the original (role, text) pair for each turn."""
        parts = self._control.split(formatted)
        return list(
            zip(map(self.unescape, parts[1::3]), map(self.unescape, parts[2::3]))
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row.get("text", ""))
        if buffered_chars >= _BATCH_CHARS or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _replay_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Replay a message's sorted events into its final (role, text), or None if no message remains."""
    role = ""
    chunks = []
    is_visible = False
    is_streaming = True
    for (*_, kind, event_role, text), _ in groupby(events):
        if kind == "delta" and is_streaming:
            chunks.append(text or "")
        elif kind in ("message", "regenerate", "edit", "delete"):
            chunks = [text or ""]
            is_streaming = kind in ("message", "regenerate")
        else:
            continue
        role = event_role or role
        is_visible = kind != "delete"
    return (role, "".join(chunks)) if is_visible else None


def _reconstruct_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Replay sorted events and yield each resulting message as a single event."""
    for key, events in groupby(_rows(batches), itemgetter(0, 1, 2)):
        if message := _replay_events(events):
            yield dict(zip(_EVENTS_SCHEMA.names, (*key, 0, "message", *message)))


def _render_conversation(
    messages: Iterable[dict],
    template: Template,
    trained_role: str,
    row_chars: int | None,
) -> Iterator[dict]:
    """Yield the formatted rows for one conversation."""
    row = None
    parts = []
    length = 0
    is_whole = True
    prev_is_response = False
    for message in messages:
        is_response = message["role"] == trained_role
        if row_chars and length >= row_chars and prev_is_response and not is_response:
            yield row | {"text": "".join(parts), "is_whole": False}
            row, parts, length, is_whole = None, [], 0, False
        row = row or message | {"loss_spans": []}
        prev_is_response = is_response
        prefix, body, suffix = template.render(message["role"], message["text"])
        start = length + len(prefix)
        if is_response and body:
            row["loss_spans"].append({"start": start, "end": start + len(body)})
        parts += prefix, body, suffix
        length = start + len(body) + len(suffix)
    yield row | {"text": "".join(parts), "is_whole": is_whole}


def _format_batches(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_reconstruct_messages(batches), itemgetter("conv_id"))
    rows = (
        row
        for _, messages in conversations
        for row in _render_conversation(messages, **options)
    )
    return _to_record_batches(rows, _FORMATTED_SCHEMA)


def _repartition_and_sort(events: DataFrame, *partition_cols: str) -> DataFrame:
    return events.repartition(*partition_cols).sortWithinPartitions(
        *map(asc_nulls_last, events.columns)
    )


def _compact_hot_conversations(events: DataFrame) -> DataFrame:
    """Compact hot conversations to one event per message without changing the final messages."""
    if not (hot_keys := find_hot_keys(events, "conv_id")):
        return events
    is_hot = key_hash(["conv_id"]).isin(*hot_keys)
    compacted = _repartition_and_sort(
        events.where(is_hot), "conv_id", "turn", "message_id"
    ).mapInArrow(
        lambda batches: _to_record_batches(
            _reconstruct_messages(batches), _EVENTS_SCHEMA
        ),
        from_arrow_schema(_EVENTS_SCHEMA),
    )
    return events.where(~is_hot).union(compacted)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to a log with one event per row.

    Every row becomes a message, including duplicates. Rows that share a turn are ordered by role and
    then text, treating null as empty. Only those rows are shuffled, unless their keys are too large
    to broadcast.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy(role, text)
    )
    event_defaults = {"message_id": lit(1), "seq": lit(0), "kind": lit("message")}
    events = turns.select("conv_id", "turn", "role", "text").withColumns(event_defaults)
    turn_hash = xxhash64("conv_id", "turn")
    duplicate_keys = materialize(
        events.groupBy(turn_hash.alias("shared")).count().where("count > 1")
    )
    if not fits_broadcast(duplicate_keys):
        return events.withColumn("message_id", row_number)
    single_message_turns, multi_message_turns = (
        events.join(broadcast(duplicate_keys), turn_hash == col("shared"), how)
        for how in ("anti", "semi")
    )
    return single_message_turns.union(
        multi_message_turns.withColumn("message_id", row_number)
    )


def format_conversations(
    events: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    row_chars: int | None = None,
) -> DataFrame:
    """Render each conversation's `text` with the template and compute its `loss_spans`.

    Spans are zero-based, half-open code point ranges that cover only the text of `trained_role`.
    Each conversation produces one row regardless of turn numbering, up to Spark's 2 GB limit. If
    `row_chars` is set, a new row starts once the current one reaches that length, but only after a
    response from `trained_role`. A conversation's rows are ordered by the `turn` and `message_id`
    of their first message, nulls last. `is_whole` is true if the conversation was not split.

    Duplicate events are applied once. Ties on `seq` are broken by kind, role and text, and events
    with an unknown or null kind are ignored. A null ID, turn or `seq` is treated as an ordinary
    value and sorts last. Null text is treated as empty. A message's role is the last one provided,
    or empty if there is none. Conversations without messages and empty logs produce no rows. Other
    columns are ignored.
    """
    numeric_cols = [
        col(name).cast("bigint") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    string_cols = [
        make_valid_utf8(name).alias(name) for name in ("kind", "role", "text")
    ]
    compacted = _compact_hot_conversations(events.select(*numeric_cols, *string_cols))
    render = partial(
        _format_batches,
        template=template,
        trained_role=trained_role,
        row_chars=row_chars,
    )
    return _repartition_and_sort(compacted, "conv_id").mapInArrow(
        render, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def _digest_conversation(
    conv_id: int, rows: Iterable[tuple], template: Template
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for _, formatted, spans in rows:
        totals["formatted_chars"] += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in spans:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def audit_formatted_conversations(
    formatted: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse the output of `format_conversations` into one audit row per conversation.

    `n_turns` counts the turns, and `turns_sha256` hashes each role and text followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans. `formatted_chars`
    is the output length. Rows marked `is_whole` are processed without a shuffle. Hashing is
    order-dependent, so the rows of a split conversation are streamed sequentially through one task.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter(0))
        return _to_record_batches(
            (_digest_conversation(*group, template) for group in conversations),
            _DIGESTS_SCHEMA,
        )

    def compute_digests(df: DataFrame) -> DataFrame:
        texts = df.select("conv_id", "text", "loss_spans")
        return texts.mapInArrow(digest_batches, from_arrow_schema(_DIGESTS_SCHEMA))

    split_conversations = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(
            "conv_id", asc_nulls_last("turn"), asc_nulls_last("message_id")
        )
    )
    return compute_digests(formatted.where("is_whole")).union(
        compute_digests(split_conversations)
    )
