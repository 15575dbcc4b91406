"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Within the text, ``<|``
is escaped as ``<\\|``, and any existing run of backslashes between the two characters gains one more. This escaping
prevents control token injection, is reversible, and leaves all other text unchanged. Roles are percent-encoded.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import let
from lakesmelt.llm.documents import with_struct_fields

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render ``turns`` into ``formatted`` text and add its ``loss_spans``, without a shuffle.

    Each span holds the ``start`` and ``end`` code point offsets of the text of a turn in ``trained_roles``. A null
    role or text is treated as empty. Empty ``turns`` yield an empty string, and null ``turns`` yield null. Each row
    is formatted independently and without truncation. Existing columns with the output names are replaced.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
        return F.struct(
            header.alias("head"),
            escape(text).alias("body"),
            role.isin(*trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((end + len(TURN_END)).alias("position"), spans.alias("spans"))

    def assemble_chat(turns: Column) -> Column:
        text = F.array_join(
            F.transform(
                turns,
                lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END)),
            ),
            "",
        )
        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<position:int,spans:array<struct<start:int,end:int>>>"
        )
        spans = F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
        return F.struct(text.alias("formatted"), spans.alias("loss_spans"))

    return with_struct_fields(
        chats, let(F.transform("turns", render_turn), assemble_chat)
    )


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no control tokens."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse ``formatted`` text back into canonical turns."""

    def parse_turn(rendered: Column) -> Column:
        role, body = (F.split(rendered, "\n", 2)[i] for i in (0, 1))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return F.array_join(F.transform(span_texts, unescape), "")


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums per ``conv_id`` from ``formatted`` and ``loss_spans``, for auditing against the source.

    Returns ``n_turns``, a SHA-256 over every turn's role and text (each followed by a newline), the length and SHA-256
    of the text in the loss spans, and ``formatted_chars``. A conversation may span many rows, ordered by ``part``.
    These are hashed incrementally rather than collected in memory. Null ids form one conversation.
    """
    text = F.coalesce("formatted", F.lit(""))
    parts = formatted_df.select(
        F.col("conv_id").cast("bigint"),
        "part",
        parse_turns(text).alias("turns"),
        F.coalesce(extract_loss_text(text, F.col("loss_spans")), F.lit("")).alias(
            "loss"
        ),
        F.length(text).alias("chars"),
    )
    schema = """
        conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
        formatted_chars bigint"""
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, schema)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, 10_000)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss"])
        formatted_chars += part["chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
