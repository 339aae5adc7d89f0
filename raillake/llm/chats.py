"""Reconstruct chats from email and forum threads by matching quoted text.

Quotes are extracted from each message and split into passages: both lines and sentences, since sentences survive
re-wrapping. Passages are normalised to letters and digits, hashed, and joined to the latest earlier message in
the thread that contains them as unquoted text. The message that matches most of the outermost quote is the
parent. A conversation follows first replies; every later reply to a message starts a new branch.

No step collects a whole thread, all replies to a message or all occurrences of a passage in a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from raillake.llm.batches import iter_chunks, iter_utf8_bytes
from raillake.llm.quotes import split_quotes
from raillake.operators.joins import reset_partitioning, lookup, union_all
from raillake.operators.ranking import with_row_number
from raillake.runtime import stage

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# A reply link requires this many matching characters, or half the quote length if that is smaller.
MIN_QUOTE_MATCH_CHARS = 24
_UNQUOTED_LEVEL = 1 << 30
_SENTENCE_ENDS = ".!?。"
_QUOTE_TYPE = pa.struct([("level", pa.int32()), ("text", pa.string())])
_PARSED_MESSAGE_TYPE = pa.struct(
    [("content", pa.string()), ("quotes", pa.list_(_QUOTE_TYPE))]
)


def link_replies(
    messages: DataFrame, unquoted_follow: bool = True, block_messages: int = 4096
) -> DataFrame:
    """Assign each message (``conv_id``, ``turn``, ``role``, ``text``) to a conversation within its thread.

    ``conv_id`` identifies the thread and ``turn`` is the arrival order. Returns both, plus ``role``, ``content``
    (without quotes), ``reply_to`` (the parent's turn), ``quote_level`` (the depth of the matched quote), a
    ``conversation`` id, and a zero-based ``position`` in it, where each message replies to the previous one.
    If ``unquoted_follow`` is set, a message with no matched quote is linked to the previous message by arrival,
    with level 0. Otherwise it starts a new conversation, which suits mailing lists.

    Duplicate rows count once. Null text is treated as empty, rows with a null ``conv_id`` form one thread, null
    turns sort last, and ties are broken by a row hash. Other columns are ignored. Quote sources are looked up in
    blocks of ``block_messages`` messages, which bounds the work per task without affecting the result.
    """
    parsed = stage(_parse_messages(messages), "messages")
    deduplicated = parsed.groupBy("conv_id", "turn", "key").agg(
        F.min("row").alias("row")
    )
    message_ids = with_row_number(
        deduplicated, ["conv_id", F.col("turn").asc_nulls_last(), "key"], "message"
    )
    message_ids = stage(message_ids.select("row", "message"), "message-numbers")

    passages = _passages(parsed.join(message_ids, "row"), unquoted_follow)
    parents = stage(
        _select_parents(_find_quote_sources(passages, block_messages)), "parents"
    )
    positions = message_ids.join(parents, "message", "left").join(
        _compute_chain_positions(parents), "message", "left"
    )
    linked = parsed.join(positions, "row")
    return linked.selectExpr(
        "conv_id",
        "turn",
        "role",
        "content",
        "reply_to",
        "quote_level",
        "coalesce(head, message) as conversation",
        "coalesce(position, 0) as position",
    )


def format_chats(
    linked: DataFrame, max_messages: int = 128, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Aggregate the output of :func:`link_replies` into chats with ``messages`` in reply order and rendered ``text``.

    Conversations longer than ``max_messages`` are split across rows, numbered by ``part``. The template takes
    a role and the content; null roles become ``unknown``.
    """
    message = F.expr(
        "struct(position, turn, reply_to, quote_level, coalesce(role, 'unknown') as role, content)"
    )
    chats = linked.groupBy(
        "conv_id",
        "conversation",
        F.floor(F.col("position") / max_messages).alias("part"),
    )
    chats = chats.agg(
        F.count("*").alias("n_messages"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )
    rendered = F.transform(
        "messages",
        lambda turn: F.format_string(template, turn["role"], turn["content"]),
    )
    return chats.withColumn("text", F.array_join(rendered, ""))


def _parse_messages(messages: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse_quotes(texts: pa.Array) -> pa.Array:
        batches = (
            [
                split_quotes(text.decode(errors="replace"))
                for text in iter_utf8_bytes(chunk)
            ]
            for chunk in iter_chunks(texts)
        )
        return pa.concat_arrays(
            [pa.array(batch, _PARSED_MESSAGE_TYPE) for batch in batches]
        )

    df = messages.selectExpr("conv_id", "turn", "role", "coalesce(text, '') as text")
    dedup_key = F.unhex(F.md5(F.to_json(F.struct("role", F.sha1("text")))))
    df = df.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "key": dedup_key,
            "parts": parse_quotes("text"),
        }
    )
    sections = F.transform(
        F.expr(
            "array_prepend(parts.quotes, struct(0 as level, parts.content as text))"
        ),
        _hash_section,
    )
    return df.select(
        "row",
        "key",
        "conv_id",
        "turn",
        "role",
        "parts.content",
        sections.alias("sections"),
    )


def _hash_section(section: Column) -> Column:
    """Return a section's quote level (0 if unquoted), its size, and the hash and length of each distinct passage."""

    def hash_passages(text: Column) -> Column:
        lines = F.split(F.regexp_replace(text, f"[{_SENTENCE_ENDS}]", ""), "\n")
        sentences = F.split(F.replace(text, F.lit("\n")), f"[{_SENTENCE_ENDS}]")
        passages = F.array_remove(F.array_union(lines, sentences), "")
        hashed = F.transform(
            passages,
            lambda x: F.struct(
                F.xxhash64(x).alias("passage"), F.length(x).alias("letters")
            ),
        )
        return F.struct(
            section["level"].alias("level"),
            F.length(text).alias("size"),
            hashed.alias("passages"),
        )

    # Wrap the normalised text in an array so that it is evaluated once rather than three times.
    normalised = F.regexp_replace(
        F.lower(section["text"]), rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_ENDS}]+", ""
    )
    return F.transform(F.array(normalised), hash_passages)[0]


def _passages(messages: DataFrame, unquoted_follow: bool) -> DataFrame:
    """Explode messages into one row per message, quote level and passage."""
    if unquoted_follow:
        # Add an empty sentinel passage, both unquoted and at the deepest level, to link each message to the previous.
        passages = "array(struct(0L as passage, 0 as letters))"
        sentinels = (
            f"struct({level} as level, 0 as size, {passages} as passages)"
            for level in (0, _UNQUOTED_LEVEL)
        )
        messages = messages.withColumn(
            "sections", F.expr(f"concat(sections, array({', '.join(sentinels)}))")
        )
    sections = messages.selectExpr(
        "xxhash64(conv_id) as thread", "message", "turn", "inline(sections)"
    )
    return sections.selectExpr("* except (passages)", "inline(passages)")


def _find_quote_sources(passages: DataFrame, block_messages: int) -> DataFrame:
    """Find each quoted passage's ``source``: the latest earlier message in the thread that contains it unquoted."""
    blocked = passages.withColumn("block", F.floor(F.col("message") / block_messages))
    keys = ["thread", "passage", "block"]
    source = F.when(F.col("level") == 0, F.struct("message", "turn"))
    in_block = (
        Window.partitionBy(keys)
        .orderBy("message", F.desc("level"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks = (
        Window.partitionBy("thread", "passage")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sources = stage(
        blocked.withColumn("near", F.max(source).over(in_block)), "passages"
    )

    # Only threads that span multiple blocks can have a source in an earlier block.
    long_threads = (
        block_sources.groupBy("thread")
        .agg(F.expr("min(block) < max(block) as spans"))
        .where("spans")
    )
    long_thread_passages = lookup(
        block_sources, stage(long_threads, "long-threads"), ["thread"], "semi"
    )
    latest_per_block = (
        reset_partitioning(long_thread_passages)
        .groupBy(keys)
        .agg(F.max("near").alias("last"))
    )
    prior_sources = latest_per_block.select(
        *keys, F.max("last").over(prior_blocks).alias("far")
    )
    quoted = lookup(
        block_sources.where("level > 0"),
        stage(prior_sources.where("far is not null"), "earlier-originals"),
        keys,
    )
    return quoted.withColumn("source", F.coalesce("near", "far")).where(
        "source is not null"
    )


def _select_parents(quote_sources: DataFrame) -> DataFrame:
    candidates = quote_sources.selectExpr(
        "*", "source.message as parent", "source.turn as reply_to"
    )
    scores = candidates.groupBy("message", "level", "parent", "reply_to")
    scores = scores.agg(F.sum("letters").alias("letters"), F.min("size").alias("size"))
    return (
        scores.where(f"letters >= least({MIN_QUOTE_MATCH_CHARS}, size / 2)")
        .groupBy("message")
        .agg(F.expr("max(struct(-level, letters, parent, reply_to, level)) as best"))
        .selectExpr(
            "message",
            "best.parent",
            "best.reply_to",
            f"best.level % {_UNQUOTED_LEVEL} as quote_level",
        )
    )


def _compute_chain_positions(parents: DataFrame) -> DataFrame:
    """Find each first reply's chain ``head`` and ``position`` by pointer jumping, doubling the distance each step."""
    edges = parents.groupBy(F.col("parent").alias("head")).agg(
        F.min("message").alias("message")
    )
    pointers = stage(
        edges.selectExpr("message", "head", "1L as position", "false as done"),
        "pointers",
    )
    resolved = []
    while not (pending := pointers.where("not done")).isEmpty():
        hops = union_all([*resolved, pointers]).selectExpr(
            "message as head", "struct(head, position, done) as ahead"
        )
        resolved.append(pointers.where("done"))
        updated = pending.join(hops, "head", "left").selectExpr(
            "message",
            "coalesce(ahead.head, head) as head",
            "position + coalesce(ahead.position, 0) as position",
            "coalesce(ahead.done, true) as done",
        )
        pointers = stage(updated, "pointers")
    return union_all([*resolved, pointers]).drop("done")
