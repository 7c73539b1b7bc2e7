"""Convert chat service event logs into training text with loss masks.

A log has rows ``(conv_id, seq, message_id, kind, role, text)``, in any order; ``seq`` orders a conversation's events.
The event kinds are:

* ``start`` creates a message with its role and initial text.
* ``delta`` appends streamed text.
* ``edit`` replaces the text, and ``regenerate`` restarts it; later deltas append to either.
* ``delete`` removes the message, unless a later edit or regeneration restores it.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from venuemill.llm.chat_template import (
    ASSISTANT,
    escape,
    parse_turns,
    turn_delimiters,
    unescape,
)
from venuemill.llm.scratch import materialize
from venuemill.operators.balance import build_hot_key_predicate
from venuemill.operators.ordering import with_sequence_columns

START, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
_EVENT_COLUMNS = ["conv_id", "seq", "message_id", "kind", "role", "text"]
_MESSAGE_KEY = ["conv_id", "message_id"]
_TURN_ORDER = ["first_seq", "role", "text", "message_id"]
_MAX_SEQ = 2**63 - 1
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed conversations ``(conv_id, turn, role, text)`` to a log with one ``start`` event per row.

    Messages are ordered by turn, nulls last, then by role and text. Duplicate rows become separate turns. Other columns
    are ignored, and no shuffle is needed.
    """
    seq = coalesce(col("turn").cast("bigint"), lit(_MAX_SEQ))
    events = turns.select("conv_id", seq.alias("seq"), "role", "text")
    # Sort first so that the generated ids are deterministic across task retries.
    with_ids = events.sortWithinPartitions(*events.columns).withColumn(
        "message_id", monotonically_increasing_id()
    )
    return with_ids.withColumn("kind", lit(START)).select(*_EVENT_COLUMNS)


def fold_events(events: DataFrame) -> DataFrame:
    """Reduce an event log to the final state of each message: ``(conv_id, message_id, first_seq, role, text)``.

    A message's text is that of its latest start, edit or regeneration, followed by any later deltas. Superseded text is
    filtered out before aggregation. Work is partitioned by message, so a very large conversation can span tasks.

    Duplicate events are applied once. Events with the same ``seq`` apply in the order of ``KINDS``, except that deltas
    come last, and then by text; a null ``seq`` sorts first. Events with a null or unknown kind are skipped. The latest
    non-null role is used. Null texts and missing roles become empty strings, null ids are treated like any other id,
    and other columns are ignored.
    """
    precedence = array_position(
        lit([START, EDIT, REGENERATE, DELETE, DELTA]), col("kind")
    )
    text = coalesce("text", lit(""))
    valid_events = events.where(col("kind").isin(*KINDS)).select(
        *_MESSAGE_KEY,
        "kind",
        "role",
        struct("seq", precedence.alias("precedence")).alias("at"),
        text.alias("text"),
    )
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    state_columns = {
        "first_seq": F.min("at").over(message_window)["seq"],
        "last_role": F.max(when(col("role").isNotNull(), struct("at", "role"))).over(
            message_window
        )["role"],
        "reset": F.max(when(col("kind") != DELTA, struct("at", "kind"))).over(
            message_window
        ),
    }
    active_events = valid_events.withColumns(state_columns).where(
        col("reset").isNull()
        | ((col("reset.kind") != DELETE) & (col("at") >= col("reset.at")))
    )
    is_delta = col("kind") == DELTA
    deltas = sort_array(collect_set(when(is_delta, struct("at", "text"))))["text"]
    return active_events.groupBy(
        *_MESSAGE_KEY, "first_seq", coalesce("last_role", lit("")).alias("role")
    ).agg(concat_ws("", F.max(when(~is_delta, col("text"))), deltas).alias("text"))


def _apply_chat_template(messages: DataFrame, max_turns: int) -> DataFrame:
    """Apply the chat template to messages that already have their ``position`` in the conversation."""
    opening, closing = turn_delimiters(col("role"))
    turn = struct(
        "position",
        concat(opening, escape("text"), closing).alias("formatted"),
        length(opening).alias("before"),
        length(closing).alias("after"),
        (col("role") == ASSISTANT).alias("trained"),
    )
    parts = messages.groupBy(
        "conv_id", expr(f"(position - 1) DIV {max_turns}").alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"))

    def accumulate_spans(acc, turn):
        end = acc["chars"] + length(turn["formatted"])
        span = struct(
            (acc["chars"] + turn["before"]).alias("start"),
            (end - turn["after"]).alias("end"),
        )
        spans = when(turn["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("chars"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("chars"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return parts.select(
        "conv_id",
        "part",
        array_join("turns.formatted", "").alias("formatted"),
        aggregate("turns", initial, accumulate_spans)["spans"].alias("loss_spans"),
    )


def render(messages: DataFrame, max_turns: int = 256) -> DataFrame:
    """Format the output of ``fold_events`` as rows ``(conv_id, part, formatted, loss_spans)``.

    Messages are ordered by their first event, with ties broken by role, text and id. ``loss_spans`` are the half-open
    code point ranges of ``formatted`` that contain the assistant's escaped text. Conversations longer than
    ``max_turns`` turns are split into multiple parts to limit row size.
    """
    return _apply_chat_template(
        with_sequence_columns(materialize(messages), ["conv_id"], _TURN_ORDER),
        max_turns,
    )


def format_conversations(events: DataFrame, max_turns: int = 256) -> DataFrame:
    """Apply ``fold_events``, then ``render``. Empty logs and conversations with no remaining messages produce no rows.

    The log is partitioned by conversation, and that one shuffle is reused for sorting, folding and rendering. Only hot
    keys (conversations too large for one task) are folded by message and then sorted across tasks.
    """
    events = events.select(*_EVENT_COLUMNS)
    is_hot = build_hot_key_predicate(events, ["conv_id"], "message_id")
    non_hot = events if is_hot is None else events.where(~is_hot)
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*_TURN_ORDER))
    formatted = _apply_chat_template(
        fold_events(non_hot.repartition("conv_id")).withColumn("position", position),
        max_turns,
    )
    return (
        formatted
        if is_hot is None
        else formatted.union(render(fold_events(events.where(is_hot)), max_turns))
    )


def _audit_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return dict(
        zip(
            _AUDIT_SCHEMA.names,
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            ),
        )
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and of the text in their loss spans.

    Hashing is sequential, so one task reads all parts of a conversation, holding only one batch in memory at a time.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audit_rows = (
            _audit_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), _AUDIT_SCHEMA)
            for rows in batched(audit_rows, 4096)
        )

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
