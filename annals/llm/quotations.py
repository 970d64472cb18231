"""Turning threads whose messages quote each other into chats, in built-in functions only.

Messages are rows of ``conv_id`` (the thread), ``turn`` (the order of posting), ``role`` and ``text``. As in e-mail,
a quoted line starts with one ``>`` for each level of quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.llm.frames import bind, text_or_empty
from annals.operators.frames import evaluate_once
from annals.operators.lookups import SizedLookup, lookup_join
from annals.operators.ordering import add_row_numbers
from annals.storage.scratch import scratch_table

# The ChatML markup of a role and its text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>"

_LINE_BREAK_PATTERN = r"\r\n?|\n"
_QUOTE_PREFIX_PATTERN = r"^[ \t]*+(?:>[> \t]*+)?"
_ATTRIBUTION_PATTERN = r"(?s)^.*\b(?:wrote|writes|schrieb|écrit|escribió) ?:\s*$"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n[> \t]*+\n"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"

_PASSAGE_KEY = ["thread", "hash"]
_QUOTE_KEY = ["message_id", "level"]
# The uses of one passage are put in order in blocks of so many messages, so that no task gets all of them.
_MESSAGES_PER_BLOCK = 256


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message, without its quotes, and with its place in a dialogue.

    Quoted sentences and lines are reduced to their letters and digits in lower case, hashed, and joined to the
    earlier messages of the thread that wrote them, so quotes may be trimmed or wrapped anew. The original of a
    level is the earlier message that wrote most of it; a passage counts less the more messages wrote it, and the
    later one wins a tie. ``quotes`` lists each ``level`` that was traced with its ``original``.

    A message replies to (``parent_id``) the original of its outermost traced level, or else to the message before
    it. The first reply continues its parent's dialogue, and any other starts a new one. ``dialogue_id`` is the
    ``message_id`` of the first message of a dialogue, and ``position`` counts from 0 there.

    Equal rows are one message. A null ``conv_id`` is a thread like any other, null turns come last, equal turns
    are ordered by role and a hash of the text, and a null text is empty. Other columns are ignored. No rows give
    no rows. No step gathers a thread in one task.
    """
    numbered = add_row_numbers(
        _parse_messages(messages).distinct(),
        ["conv_id", "undated", "turn", "role", "digest"],
        "message_id",
    )
    successors = numbered.select(
        (F.col("message_id") + 1).alias("message_id"),
        F.struct("conv_id").alias("before"),
    )
    previous = F.when(F.col("before") == F.struct("conv_id"), F.col("message_id") - 1)
    replies = scratch_table(
        numbered.select("message_id", "conv_id")
        .join(successors, "message_id", "left")
        .join(_resolve_quote_sources(numbered), "message_id", "left")
        .select(
            "message_id",
            F.coalesce(F.get("quotes", 0)["original"], previous).alias("parent_id"),
            F.coalesce("quotes", F.array()).alias("quotes"),
        )
    )
    content = numbered.select("message_id", "conv_id", "turn", "role", "text")
    return content.join(replies, "message_id").join(
        _assign_dialogues(replies), "message_id"
    )


def format_chats(
    linked: DataFrame, part_size: int = 64, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Write out the dialogues of :func:`link_replies` in reply order, in parts of up to ``part_size`` messages.

    A row holds the ``chat`` of one ``part``, its ``turns``, and in ``n_traced`` how many of its messages were
    placed by a quote. A null role is written as ``unknown``.
    """
    written = F.format_string(
        template, F.coalesce(F.col("role").cast("string"), F.lit("unknown")), "text"
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("position", "turn", written.alias("written")))
    )
    return (
        linked.groupBy(
            "conv_id",
            "dialogue_id",
            F.floor(F.col("position") / part_size).alias("part"),
        )
        .agg(
            ordered.alias("messages"),
            F.count_if(F.size("quotes") > 0).alias("n_traced"),
        )
        .withColumns(
            {
                "turns": F.col("messages.turn"),
                "chat": F.array_join("messages.written", "\n"),
            }
        )
        .drop("messages")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each message with its own ``text`` and the ``passages`` of all its levels; its own words are level 0."""
    lines = F.col("lines")
    own = F.array_join(F.filter(lines, lambda line: line.level == 0)["text"], "\n")
    passages = F.transform(
        F.array_distinct(lines.level), lambda level: _extract_passages(lines, level)
    )
    identity = ["conv_id", "turn", "role"]
    return messages.select(
        *identity,
        F.xxhash64(text_or_empty()).alias("digest"),
        evaluate_once(_lines_with_quote_level()).alias("lines"),
    ).select(
        *identity,
        "digest",
        F.isnull("turn").alias("undated"),
        F.btrim(own, F.lit("\n")).alias("text"),
        F.flatten(passages).alias("passages"),
    )


def _lines_with_quote_level() -> Column:
    """The ``level`` and ``text`` of each line, but for those like "Ann wrote:" that only introduce a quote."""

    def levelled(line: Column) -> Column:
        marks = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        return F.struct(
            (F.length(marks) - F.length(F.replace(marks, F.lit(">")))).alias("level"),
            line.alias("text"),
        )

    def introduces_quote(lines: Column, index: Column) -> Column:
        line = lines[index]
        following = F.get(lines, index + 1)
        next_level = F.when(
            following.text == "", F.get(lines, index + 2).level
        ).otherwise(following.level)
        return F.coalesce(next_level > line.level, F.lit(False)) & line.text.rlike(
            _ATTRIBUTION_PATTERN
        )

    every_line = F.transform(F.split(text_or_empty(), _LINE_BREAK_PATTERN), levelled)
    return bind(
        every_line,
        lambda lines: F.filter(lines, lambda _, index: ~introduces_quote(lines, index)),
    )


def _extract_passages(lines: Column, level: Column) -> Column:
    """The ``level``, ``hash`` and ``size`` of each different normalised sentence and line of one level."""

    def cut(texts: Column) -> Column:
        return F.concat(
            texts, F.split(F.array_join(texts, "\n"), _SENTENCE_BREAK_PATTERN)
        )

    # Lines of other levels become blank, which ends a sentence.
    pieces = bind(
        F.transform(
            lines,
            lambda line: F.when(line.level == level, F.lower(line.text)).otherwise(""),
        ),
        cut,
    )
    normalised = F.array_distinct(
        F.transform(
            pieces, lambda piece: F.regexp_replace(piece, _NON_WORD_PATTERN, "")
        )
    )
    return F.transform(
        F.array_remove(normalised, ""),
        lambda words: F.struct(
            level.alias("level"),
            F.xxhash64(words).alias("hash"),
            F.length(words).alias("size"),
        ),
    )


def _resolve_quote_sources(numbered: DataFrame) -> DataFrame:
    """The ``quotes`` of each message that has a traceable one."""
    passages = numbered.select(
        "message_id", F.xxhash64("conv_id").alias("thread"), F.inline("passages")
    )
    own = passages.filter("level = 0").select(
        *_PASSAGE_KEY, F.col("message_id").alias("original")
    )
    counted = own.groupBy(*_PASSAGE_KEY).agg(
        F.min("original").alias("earliest"), F.count("*").alias("writers")
    )
    # Most passages have a single writer. Those are added up at once, and only the others are kept apart.
    quoted = scratch_table(
        lookup_join(passages.filter("level > 0"), counted, _PASSAGE_KEY)
        .filter("earliest < message_id")
        .groupBy(
            *_QUOTE_KEY,
            "thread",
            F.when(F.col("writers") > 1, F.col("hash")).alias("hash"),
            "earliest",
            "writers",
        )
        .agg(F.sum(F.ceil(F.col("size") / F.col("writers"))).alias("evidence"))
    )
    sole = quoted.filter("writers = 1").select(
        *_QUOTE_KEY, F.col("earliest").alias("original"), "evidence"
    )
    repeated = quoted.filter("writers > 1").drop("earliest")
    wanted = SizedLookup.of(
        repeated.select(*_PASSAGE_KEY, "writers").distinct(), _PASSAGE_KEY
    )
    written = scratch_table(
        wanted.join(own).filter(F.isnotnull("writers")).drop("writers")
    )
    shared = scratch_table(_with_latest_source(repeated, written))

    def best_of(candidates: DataFrame) -> DataFrame:
        matched = (
            candidates.distinct()
            .join(shared, _QUOTE_KEY)
            .join(written, [*_PASSAGE_KEY, "original"])
        )
        return (
            sole.union(matched.select(*sole.columns))
            .groupBy(*_QUOTE_KEY, "original")
            .agg(F.sum("evidence").alias("evidence"))
            .groupBy(*_QUOTE_KEY)
            .agg(F.max(F.struct("evidence", "original")).alias("best"))
        )

    leaders = scratch_table(
        best_of(sole.drop("evidence").union(shared.select(*_QUOTE_KEY, "latest")))
    )
    return (
        best_of(
            leaders.select(*_QUOTE_KEY, "best.original").union(
                _find_competing_sources(leaders, shared, written)
            )
        )
        .groupBy("message_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "best.original"))).alias(
                "quotes"
            )
        )
    )


def _with_latest_source(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """Add to each quoted passage the ``latest`` message that wrote it before it was quoted."""
    uses = quoted.unionByName(
        written.withColumn("message_id", F.col("original")), allowMissingColumns=True
    )
    uses = uses.withColumn("block", F.floor(F.col("message_id") / _MESSAGES_PER_BLOCK))
    block = [*_PASSAGE_KEY, "block"]

    def latest_before(group: list[str], order: str) -> Column:
        earlier = (
            Window.partitionBy(*group)
            .orderBy(order)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.max("original").over(earlier)

    blocks = uses.groupBy(*block).agg(F.max("original").alias("original"))
    return (
        uses.join(
            blocks.select(
                *block, latest_before(_PASSAGE_KEY, "block").alias("carried")
            ),
            block,
        )
        .withColumn("latest", F.coalesce(latest_before(block, "message_id"), "carried"))
        .filter(F.isnull("original"))
        .select(*quoted.columns, "latest")
    )


def _find_competing_sources(
    leaders: DataFrame, shared: DataFrame, written: DataFrame
) -> DataFrame:
    """Every ``original`` that could still beat the ``best`` one found for a quote.

    A quote's passages are added up from the commonest on. As long as a message that wrote all of them would not
    win, their writers need not be listed: a winner also wrote a rarer passage, and is found by that. So a
    signature does not pair each of its writers with each quote of it.
    """
    so_far = Window.partitionBy(*_QUOTE_KEY).orderBy(F.desc("writers"), "hash")
    bound = F.struct(
        F.sum("evidence").over(so_far).alias("evidence"),
        F.min("latest").over(so_far).alias("original"),
    )
    deciding = (
        shared.withColumn("bound", bound)
        .join(leaders, _QUOTE_KEY)
        .filter("bound > best")
    )
    return (
        deciding.join(written, _PASSAGE_KEY)
        .filter("original < message_id")
        .select(*_QUOTE_KEY, "original")
    )


def _assign_dialogues(replies: DataFrame) -> DataFrame:
    """The ``dialogue_id`` and ``position`` of each message, by pointer jumping in log2(longest dialogue) passes.

    Dialogues are chains, so the messages that are still jumping all point to different ones and no join is skewed.
    """
    first_replies = (
        replies.dropna(subset="parent_id")
        .groupBy("parent_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    reached = scratch_table(
        replies.select("message_id")
        .join(first_replies, "message_id", "left")
        .select(
            "message_id",
            F.coalesce("parent_id", "message_id").alias("dialogue_id"),
            F.isnotnull("parent_id").cast("long").alias("position"),
        )
    )
    stride = 1
    while not (jumping := reached.filter(F.col("position") == stride)).isEmpty():
        onward = reached.toDF("dialogue_id", "further", "distance")
        jumped = jumping.join(onward, "dialogue_id").selectExpr(
            "message_id", "further", "position + distance"
        )
        reached = scratch_table(
            reached.filter(F.col("position") < stride).union(jumped), replaces=reached
        )
        stride *= 2
    return reached
