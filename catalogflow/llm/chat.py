"""Format chat logs as training texts, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request stores a conversation of n turns up to n
times. A rolling hash over the turns identifies every prefix of every conversation, so one anti-join removes
the redundant snapshots. Only hashes are sorted and compared. Texts are shuffled once for rendering,
and a second time only for conversations too long for one row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from catalogflow.functions.hashing import fingerprint
from catalogflow.llm.columns import null_to_empty
from catalogflow.operators.joins import join_groups, prepare_lookup_table
from catalogflow.operators.ordering import assign_dense_keys, with_running_totals
from catalogflow.storage.scratch import pin, scratch_scope

UNKNOWN_ROLE = "unknown"


class ChatTemplate(NamedTuple):
    """The delimiters around each turn and the special tokens (``markers``) they contain. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``loss_spans``: the ``start``
    and exclusive ``end`` character offsets of the trained role's messages. A row holds up to ``part_turns``
    turns, so long conversations are split into parts to bound row size. ``spells_marker`` flags rows where
    a role or text contains one of the template's special tokens, which could be used to inject a turn.

    A conversation is dropped if its roles and texts, in turn order, are a prefix of a longer one. Among exact
    duplicates the lowest id is kept, and ``n_copies`` counts them. Turn numbers only set the order and may have gaps.

    Rows with a null ``conv_id`` are dropped. A null role becomes ``unknown``, a null text becomes empty,
    and a null turn sorts first. Duplicate rows count once; distinct rows with the same turn number are
    ordered by role, then by a hash of their text. Texts are neither truncated nor escaped, other columns
    are ignored, and empty input produces empty output.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    messages = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        fingerprint(role, text).alias("digest"),
        text.alias("text"),
    )
    with scratch_scope(turns.sparkSession) as persist_result:
        prefixes = pin(
            _compute_prefix_hashes(messages.drop("text").distinct(), part_turns)
        )
        parts = persist_result(_find_maximal_parts(prefixes))
        overflow = persist_result(
            prefixes.filter(col("part") > 0).select("conv_id", "message", "part")
        )

    sorted_turns = sort_array(collect_set(struct("turn", "role", "digest", "text")))
    retained_messages = _with_parts(messages, overflow).join(parts, ["conv_id", "part"])
    turns_by_part = retained_messages.groupBy(*parts.columns).agg(
        sorted_turns.alias("turns")
    )
    return turns_by_part.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join(
            transform("turns", lambda turn: concat(*_render_turn(turn, template))), ""
        ).alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
        exists("turns", lambda turn: _contains_special_token(turn, template)).alias(
            "spells_marker"
        ),
    )


def _message_key() -> Column:
    """Return the key of a message within its conversation. The struct makes joins on the turn number null-safe."""
    return struct("turn", "digest")


def _compute_prefix_hashes(messages: DataFrame, part_turns: int) -> DataFrame:
    """Hash the conversation ``prefix`` ending at each turn, and flag the full conversation with ``is_whole``.

    The hash is a running sum of each turn's content and position hash, so it can be computed across partitions.
    Turns beyond the first ``part`` also carry their ``message`` key.
    """
    numbered = assign_dense_keys(
        messages, "position", ["turn", "role", "digest"], by=["conv_id"]
    )
    hash_cols = {
        half: xxhash64("position", f"digest.{half}").cast("decimal(20)")
        for half in ("high", "low")
    }
    part = floor(col("position") / part_turns)
    part_cols = {"part": part, "message": when(part > 0, _message_key())}
    turn_hashes = numbered.withColumns(
        {**hash_cols, **part_cols, "turns": lit(1)}
    ).drop("turn", "role", "digest")
    return with_running_totals(
        turn_hashes, [*hash_cols, "turns"], ["position"], by=["conv_id"]
    ).select(
        "conv_id",
        *part_cols,
        struct("running_high", "running_low").alias("prefix"),
        (col("running_turns") == col("total_turns")).alias("is_whole"),
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts of the conversations to keep. Both anti-join inputs are deduplicated by hash to avoid skew."""
    proper_prefixes = prefixes.filter(~col("is_whole")).select("prefix").distinct()
    aggs = (
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_copies"),
        (F.max("part") + 1).alias("parts"),
    )
    maximal = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(*aggs)
        .join(proper_prefixes, "prefix", "left_anti")
    )
    return join_groups(
        prefixes.select("conv_id", "part").distinct(),
        pin(maximal.drop("prefix")),
        "conv_id",
        "parts",
    )


def _with_parts(messages: DataFrame, overflow: DataFrame) -> DataFrame:
    """Add each message's ``part`` from ``overflow``, defaulting to 0. Only long conversations are looked up."""
    long_conv_ids = prepare_lookup_table(overflow.select("conv_id").distinct())
    long_convs, short_convs = (
        messages.join(long_conv_ids, "conv_id", how)
        for how in ("left_semi", "left_anti")
    )
    joined = long_convs.withColumn("message", _message_key()).join(
        overflow, ["conv_id", "message"], "left"
    )
    return (
        joined.drop("message")
        .unionByName(short_convs, allowMissingColumns=True)
        .fillna(0, "part")
    )


def _contains_special_token(turn: Column, template: ChatTemplate) -> Column:
    conditions = (
        turn[field].contains(marker)
        for field in ("role", "text")
        for marker in template.markers
    )
    return reduce(or_, conditions, lit(False))


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Render a turn's header and body."""
    header = concat(lit(template.before_role), turn["role"], lit(template.before_text))
    return header, concat(turn["text"], lit(template.after_text))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["length"] + length(header)
        end = start + length(body)
        extended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length:int,spans:array<struct<start:int,end:int>>>"
    )
    return aggregate(turns, initial, add_turn)["spans"]
