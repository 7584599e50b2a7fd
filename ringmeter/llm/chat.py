"""Perspective rotation: build one training sample per conversation participant, with that participant as assistant.

All other participants become named users, which keeps speakers distinct in multi-party conversations. Only
assistant messages contribute to the loss. Samples are rendered in ChatML format.
"""

from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ringmeter.llm.batches import (
    list_array,
    cache_per_worker,
    struct_array,
    make_text_udf,
)
from ringmeter.llm.encoding import TextEncoder
from ringmeter.llm.frames import text_or_empty, with_struct_fields
from ringmeter.operators.hot_keys import with_skew_aware_running_aggregates
from ringmeter.operators.keyed import broadcast_if_small
from ringmeter.operators.scan import RunningAggregate
from ringmeter.sources.scratch import materialize_parquet

START, END = "<|im_start|>", "<|im_end|>"
_UNKNOWN_SPEAKER = "unknown"
_BROADCAST_ROW_BYTES = 64


def _with_part_numbers(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into numbered parts of up to ``max_turns`` turns, ranking only those over the limit."""
    turn_counts = turns.groupBy(xxhash64("conversation").alias("long_key")).count()
    long_keys = materialize_parquet(
        turn_counts.filter(col("count") > max_turns).select("long_key")
    )
    first_part = lit(0).cast("long")
    if not (key_count := long_keys.count()):
        return turns.withColumn("part", first_part)

    long_keys = broadcast_if_small(long_keys, key_count, _BROADCAST_ROW_BYTES)
    join_condition = xxhash64("conversation") == col("long_key")
    long_conversations = materialize_parquet(
        turns.join(long_keys, join_condition, "semi").distinct()
    )
    aggregates = {"place": RunningAggregate("sum", "1", "through")}
    ranked = with_skew_aware_running_aggregates(
        long_conversations, "conversation", ["turn", "tie_break"], aggregates
    )
    return (
        ranked.withColumn("part", expr(f"(place - 1) DIV {max_turns}"))
        .drop("place")
        .unionByName(
            turns.join(long_keys, join_condition, "anti").withColumn("part", first_part)
        )
    )


def _escape_markers(text: Column) -> Column:
    """Escape ChatML special tokens in ``text`` so that a speaker cannot inject a fake turn."""
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _build_message(turn: Column, assistant: Column, system: str) -> Column:
    role = (
        when(turn.speaker == system, "system")
        .when(turn.speaker == assistant, "assistant")
        .otherwise("user")
    )
    name = when(role == "user", turn["name"])
    return struct(role.alias("role"), name.alias("name"), turn.content.alias("content"))


def _format_header(message: Column) -> Column:
    return concat(
        lit(START), concat_ws(" name=", message.role, message["name"]), lit("\n")
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + length(_format_header(message))
        end = start + length(message.content) + len(END)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.role == "assistant", appended).otherwise(acc.spans)
        return struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    return aggregate(
        messages,
        struct(lit(0).cast("long").alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def rotate_perspectives(
    turns: DataFrame,
    max_turns: int = 512,
    system: str = "system",
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return ``messages``, rendered ``text`` and ``loss_spans`` for each conversation, ``part`` and ``speaker``.

    Spans are code point ranges covering each assistant message's content and end token. Turns by ``system``
    appear in every perspective but get no sample of their own. The same applies to turns with a null speaker,
    which appear as the user "unknown". Conversations longer than ``max_turns`` are split into parts, each
    rotated among its own speakers, so no turn is dropped and no task holds more than one part at a time.

    Duplicate rows are removed. Turns with a null turn number sort last, and ties are broken by a content hash.
    Null text is treated as an empty turn. Rows with a null conversation id form a single conversation.
    Other columns are dropped.
    """
    speaker = col(speaker_column).cast("string")
    content = text_or_empty(text_column)
    turns = turns.select(
        col(conversation_column).alias("conversation"),
        coalesce(col(turn_column).cast("long"), lit(2**63 - 1)).alias("turn"),
        xxhash64(speaker, lit(0), content).alias("tie_break"),
        speaker.alias("speaker"),
        _escape_markers(
            regexp_replace(coalesce(speaker, lit(_UNKNOWN_SPEAKER)), r"\s", "_")
        ).alias("name"),
        _escape_markers(content).alias("content"),
    )
    sorted_turns = sort_array(
        collect_set(struct("turn", "tie_break", "speaker", "name", "content"))
    )
    dialogues = (
        _with_part_numbers(turns, max_turns)
        .groupBy("conversation", "part")
        .agg(sorted_turns.alias("turns"))
    )

    participants = F.filter(
        array_distinct(col("turns.speaker")), lambda name: name != system
    )
    samples = dialogues.withColumn("speaker", explode(participants)).withColumn(
        "messages",
        transform("turns", lambda turn: _build_message(turn, col("speaker"), system)),
    )
    rendered = transform(
        "messages",
        lambda msg: concat(_format_header(msg), msg.content, lit(END + "\n")),
    )
    return samples.select(
        col("conversation").alias(conversation_column),
        "part",
        "speaker",
        "messages",
        concat_ws("", rendered).alias("text"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )


def with_token_masks(samples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize rotated samples, adding ``token_ids`` and a ``loss_mask`` that is true within the loss spans.

    The text is split at span boundaries and each segment is encoded separately, like a prompt and its completion,
    so no token crosses a boundary. If the tokenizer lacks the two ChatML tokens, they get the next available ids.
    """
    encoder_factory = partial(TextEncoder, markers=(START, END))
    get_encoder = cache_per_worker(
        samples.sparkSession, encoder_factory, Path(tokenizer_path).read_text("utf-8")
    )

    def encode(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments, segment_mask, row_offsets = [], [], [0]
        for text, loss_spans in zip(texts.to_pylist(), spans.to_pylist()):
            boundaries = [
                0,
                *(
                    offset
                    for span in loss_spans
                    for offset in (span["start"], span["end"])
                ),
                len(text),
            ]
            segments += [text[start:end] for start, end in pairwise(boundaries)]
            segment_mask += [False, True] * len(loss_spans) + [False]
            row_offsets.append(len(segments))
        encoded = get_encoder().encode(pa.array(segments, pa.string()))
        lengths = np.diff(encoded.offsets.take(row_offsets))
        mask = np.repeat(np.array(segment_mask, bool), encoded.value_lengths())
        token_ids = list_array(encoded.values.cast(pa.int32()), lengths)
        return struct_array(token_ids=token_ids, loss_mask=list_array(mask, lengths))

    tokenize_udf = make_text_udf(
        encode, "token_ids array<int>, loss_mask array<boolean>"
    )
    return with_struct_fields(samples, tokenize_udf(col("text"), col("loss_spans")))
