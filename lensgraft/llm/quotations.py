"""Reconstruct reply threads from quoted text, and return conversations in reply order with quotes stripped.

A line's quote level is its number of leading ``>`` characters. Each quoted line, and each run of lines at one level, is
a passage. Passages are lowercased and whitespace-normalised before hashing, so rewrapped text still matches. A
passage's original is the first earlier message in the conversation that contains it as an unquoted line or paragraph.
A message's parent is the original that it quotes at the lowest level, with ties broken by longest passage and then by
latest message. If it quotes no known message, its parent is the previous message. Only column expressions and joins
are used, so no task has to hold a whole conversation.

Messages are ordered by turn (nulls last), then by role and hash. Duplicate rows are dropped. Null and quote-only texts
become empty. Rows with a null id form one conversation. Quotes without an original are stripped too. Other columns are
ignored. Empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from lensgraft.functions.numeric import with_optimizer_barrier
from lensgraft.llm.prefix_sums import with_prefix_sums
from lensgraft.llm.reply_order import with_reply_positions
from lensgraft.operators.sizing import join_lookup
from lensgraft.session import materialize

MESSAGES_PER_PART = 256

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+(>[> \t]*+)?"
_QUOTED_LINE_PATTERN = r"(?dm)^[ \t]*+>"
# Matches a quoted line and any attribution line directly above it, such as "On Monday, Ana wrote:".
_QUOTATION_PATTERN = r"(?dm)^(?:[^\n]*+(?<=wrote:|writes:)\n)?[ \t]*+>[^\n]*+\n?"


def link_replies(
    messages: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per message: ``conv_id``, zero-based ``position`` in reply order, ``turn``, ``role`` and ``text``.

    Reply order is a depth-first preorder traversal of the reply tree, earliest reply first. The output also includes
    ``parent_turn``, whether the parent was inferred from a quote (``by_quote``), and the deepest ``quote_level``
    stripped.
    """
    text = regexp_replace(coalesce(text_col, lit("")), r"\r\n?", "\n")
    # Wrap the id in a struct to make joins on it null-safe.
    normalised = messages.select(
        struct(col(id_col).alias("id")), turn_col, role_col, text
    )
    keyed = normalised.toDF("conversation", "turn", "role", "text").withColumn(
        "message", _digest(struct("*"))
    )
    metadata = materialize(
        keyed.withColumn("has_quotes", col("text").rlike(_QUOTED_LINE_PATTERN))
        .drop("text")
        .distinct()
    )

    order_by = [asc_nulls_last("turn"), "role", "message"]
    numbered = with_prefix_sums(
        metadata, ["conversation"], order_by, {"number": lit(1)}
    )
    numbered = materialize(numbered.select("message", "conversation", "number", "turn"))
    conversations_with_quotes = (
        metadata.filter("has_quotes").select("conversation").distinct()
    )
    passages = _extract_passages(
        join_lookup(
            keyed,
            conversations_with_quotes,
            ["conversation"],
            "left_semi",
            salt_by="message",
        )
    )
    quoted_parents = _find_quoted_parents(passages.join(numbered, "message"))

    previous_number = when(col("number") > 0, col("number") - 1)
    linked = numbered.join(
        quoted_parents, ["conversation", "number"], "left"
    ).withColumns(
        {
            "parent": coalesce("original", previous_number),
            "by_quote": col("original").isNotNull(),
        }
    )
    parents = numbered.select("conversation", "number", "turn").toDF(
        "conversation", "parent", "parent_turn"
    )
    with_positions = with_reply_positions(materialize(linked)).join(
        parents, ["conversation", "parent"], "left"
    )
    # The text is shuffled only here. Deduplication and the join share the same shuffle.
    return (
        keyed.dropDuplicates(["message"])
        .join(with_positions.drop("conversation", "turn"), "message")
        .select(
            col("conversation.id").alias("conv_id"),
            "position",
            "turn",
            "role",
            _strip_quotes(col("text")).alias("text"),
            "parent_turn",
            "by_quote",
            array_max(transform(split("text", "\n"), _quote_depth)).alias(
                "quote_level"
            ),
        )
    )


def build_conversations(
    linked_messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Build chat transcripts from the output of :func:`link_replies`.

    Each row has ``conv_id``, ``part`` and ``messages``, an array of (``role``, ``content``) structs. Long conversations
    are split into multiple parts to bound the row size.
    """
    message = struct(
        "position", struct("role", col("text").alias("content")).alias("message")
    )
    parts = linked_messages.groupBy(
        "conv_id", floor(col("position") / messages_per_part).alias("part")
    )
    return parts.agg(sort_array(collect_list(message))["message"].alias("messages"))


def _digest(row: Column) -> Column:
    return unhex(substring(sha2(to_json(row), 256), 1, 32))


def _quote_depth(line: Column) -> Column:
    return regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 1), lit(">"))


def _normalise_line(line: Column) -> Column:
    return lower(
        trim(
            regexp_replace(
                regexp_replace(line, _QUOTE_PREFIX_PATTERN, ""), r"(?U)\s++", " "
            )
        )
    )


def _strip_quotes(text: Column) -> Column:
    """Remove quotes, then collapse repeated blank lines and trim them at both ends. Quote-free text is unchanged."""
    stripped = btrim(
        regexp_replace(regexp_replace(text, _QUOTATION_PATTERN, ""), r"\n{3,}", "\n\n"),
        lit("\n"),
    )
    return when(text.rlike(_QUOTED_LINE_PATTERN), stripped).otherwise(text)


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return ``message``, ``level``, ``length`` and ``digest`` for each line, paragraph and entire quote level."""
    lines, starts = col("lines"), col("starts")

    def parse_line(line):
        return struct(
            _quote_depth(line).alias("level"), _normalise_line(line).alias("words")
        )

    def is_paragraph_start(line_number):
        previous = get(lines, line_number - 2)
        line = get(lines, line_number - 1)
        return coalesce(
            (previous["level"] != line["level"]) | (previous["words"] == ""), lit(True)
        )

    def concat_lines(passage_lines):
        words = array_join(array_remove(passage_lines["words"], ""), " ")
        return struct(passage_lines[0]["level"].alias("level"), words.alias("words"))

    def extract_paragraph(start, index):
        end = coalesce(get(starts, index + 1) - 1, size(lines))
        return concat_lines(
            transform(
                sequence(start, end), lambda line_number: get(lines, line_number - 1)
            )
        )

    def extract_level(level):
        return concat_lines(F.filter(lines, lambda line: line["level"] == level))

    parsed = messages.select(
        "message",
        with_optimizer_barrier(transform(split("text", "\n"), parse_line)).alias(
            "lines"
        ),
    )
    with_starts = parsed.withColumn(
        "starts",
        with_optimizer_barrier(
            F.filter(sequence(lit(1), size(lines)), is_paragraph_start)
        ),
    )
    levels = array_distinct(lines["level"])
    passages = concat(
        lines, transform(starts, extract_paragraph), transform(levels, extract_level)
    )
    non_empty = with_starts.select("message", inline(passages)).filter("words != ''")
    hashed = non_empty.select(
        "message",
        "level",
        length("words").alias("length"),
        xxhash64("words").alias("digest"),
    )
    return hashed.distinct()


def _find_quoted_parents(passages: DataFrame) -> DataFrame:
    """Return ``conversation``, ``number`` and the parent (``original``) of each message that quotes an earlier one."""
    passages = materialize(passages)
    join_keys = ["conversation", "digest", "length"]
    originals = (
        passages.filter("level = 0")
        .groupBy(join_keys)
        .agg(F.min("number").alias("original"))
    )
    # Materialize the aggregate so that Spark can split skewed join partitions caused by heavily quoted passages.
    matches = (
        passages.filter("level > 0")
        .join(materialize(originals), join_keys)
        .filter("original < number")
    )
    priority = struct(-col("level"), "length", "original")
    return matches.groupBy("conversation", "number").agg(
        F.max(priority)["original"].alias("original")
    )
