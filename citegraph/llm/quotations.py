"""Rebuilding conversations from mail and forum messages that quote each other.

Archives often lack reply headers, and their messages repeat earlier ones behind ``>`` marks. Here the
quotes supply the missing links and are then removed, so that each thing is said once, by its author.
Only built-in functions are used. Threads are found on hashes alone; the texts wait in a table meanwhile,
and are shuffled once to meet their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.llm.documents import sanitize_text
from citegraph.llm.reply_order import compute_thread_order, with_previous_position
from citegraph.llm.spans import bind_once
from citegraph.operators.joins import lookup_join
from citegraph.operators.ordering import with_global_position
from citegraph.runtime.checkpoints import materialise, materialise_as_parquet

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"

# A short line such as "On Monday, Sam wrote:" that introduces a quote, in English, German, French or Spanish.
ATTRIBUTION_PATTERN = r"(?dm)^(?=.{1,200}:[ \t\r]*+\n).*(?:wrote|writes|schrieb|a écrit|escribió).*+\n(?:[ \t\r]*+\n)?(?=[ \t]*+>)"

# A normalised text has only letters, digits, line breaks and a mark at the end of each sentence.
SENTENCE_END_PATTERN = r"[.!?](?=\s)"
SENTENCE_DELIMITER = "\f"
IGNORED_CHARS_PATTERN = rf"[^\p{{L}}\p{{N}}\n{SENTENCE_DELIMITER}]+"


def link_replies(messages: DataFrame, min_shared_chars: int = 40) -> DataFrame:
    """Thread messages (``message_id``, ``sent_at``, ``author``, ``text``) by what they quote.

    Returns one row per input row: ``thread``, ``turn`` and ``depth`` as in `reading_order`, the four input
    columns with the quotes removed from ``text``, and ``reply_to``, the id of the parent.

    Each quoted line and sentence is traced to the latest earlier message that says it in its own words;
    case, spacing, punctuation and line wrapping are ignored. A message is a possible parent if it accounts
    for ``min_shared_chars`` letters and digits of one quote level, or for half of them. The shallowest level
    wins, so a reply to a lost message attaches to its grandparent; then the larger share, then the later
    message. A message without a parent starts a thread, and its quotes are removed all the same.

    ``sent_at`` may be of any ordered type. Nulls come first, and ties go by id and then by a hash. Repeated
    rows stay as separate messages, and a null text is empty.
    """
    require_columns(
        messages, ["message_id", "sent_at", "author", "text"], "the message table"
    )
    blocks = messages.select(
        "message_id",
        "sent_at",
        "author",
        split_quote_blocks(sanitize_text()).alias("blocks"),
    )
    own_words = array_join(
        F.filter("blocks", lambda block: block["level"] == 0)["text"], "\n"
    )
    parts = {
        "text": btrim(own_words, lit(" \t\r\n")),
        "passages": flatten(transform("blocks", _hash_passages)),
        "tie": xxhash64("author", "blocks"),
        "row": monotonically_increasing_id(),
    }
    stored = materialise_as_parquet(blocks.withColumns(parts).drop("blocks")).frame

    # Three lists of numbers take less than half the room of one list of structs.
    order = ["sent_at", "message_id", "tie"]
    lists = ["passages.level", "passages.passage", "passages.chars"]
    placed = with_global_position(stored.select("row", *order, *lists), order).frame
    passages = placed.selectExpr(
        "position", "inline(arrays_zip(level, passage, chars))"
    )
    replies = materialise(_find_parents(passages, min_shared_chars)).frame

    names = placed.selectExpr("position AS parent", "message_id AS reply_to")
    threading = compute_thread_order(replies).join(
        lookup_join(replies, names, "parent"), "position", "left"
    )
    alone = aliased_exprs(
        thread="coalesce(thread, position)",
        turn="coalesce(turn, 0)",
        depth="coalesce(depth, 0)",
    )
    places = placed.join(threading, "position", "left").select(
        "row", *alone, "reply_to"
    )
    threaded = stored.join(places, "row")
    return threaded.select(
        "thread", "turn", "depth", "message_id", "sent_at", "author", "text", "reply_to"
    )


def group_conversations(linked: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Gather the result of `link_replies` into rows of ``thread``, ``part`` and ``messages`` in reply order.

    A longer thread continues in further parts, so that no row grows without bound and no turn is lost.
    """
    message = struct("turn", "depth", "message_id", "reply_to", "author", "text")
    parts = linked.groupBy("thread", expr(f"turn DIV {turns_per_part} AS part"))
    return parts.agg(sort_array(collect_list(message)).alias("messages"))


def split_quote_blocks(text: Column) -> Column:
    """Cut a message into runs of lines with the same quote ``level``, and their ``text`` without the marks."""

    def parsed(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def runs(lines: Column) -> Column:
        def starts_run(number: Column) -> Column:
            return ~lines[number]["level"].eqNullSafe(get(lines, number - 1)["level"])

        def blocks(firsts: Column) -> Column:
            def block(first: Column, index: Column) -> Column:
                own = F.slice(
                    lines,
                    first + 1,
                    coalesce(get(firsts, index + 1), size(lines)) - first,
                )
                return struct(
                    lines[first]["level"].alias("level"),
                    array_join(own["text"], "\n").alias("text"),
                )

            return transform(firsts, block)

        return bind_once(
            F.filter(sequence(lit(0), size(lines) - 1), starts_run), blocks
        )

    return bind_once(
        transform(
            split(regexp_replace(text, ATTRIBUTION_PATTERN, ""), r"\r?\n"), parsed
        ),
        runs,
    )


def _hash_passages(block: Column) -> Column:
    """Hashes of a block's lines, which survive trimming, and of its sentences, which survive rewrapping."""
    mark = lit(SENTENCE_DELIMITER)

    def hashed(passage: Column) -> Column:
        chars = length(passage).alias("chars")
        return struct(
            block["level"].alias("level"), xxhash64(passage).alias("passage"), chars
        )

    def pieces(plain: Column) -> Column:
        lines = split(replace(plain, mark), "\n")
        sentences = split(
            replace(replace(plain, lit("\n\n"), mark), lit("\n")), SENTENCE_DELIMITER
        )
        return array_remove(concat(lines, sentences), "")

    normalised = regexp_replace(
        regexp_replace(lower(block["text"]), SENTENCE_END_PATTERN, SENTENCE_DELIMITER),
        IGNORED_CHARS_PATTERN,
        "",
    )
    return transform(bind_once(normalised, pieces), hashed)


def _find_parents(passages: DataFrame, min_shared_chars: int) -> DataFrame:
    """The ``position`` of each message that has a ``parent``."""
    traced = with_previous_position(passages, "passage", col("level") == 0).where(
        "level > 0"
    )
    # Every character is in one line and one sentence, so each of the two counts for half of its length.
    votes = (
        traced.repartition("position")
        .groupBy("position", "level", "previous")
        .agg(*aliased_exprs(chars="sum(chars) / 2"))
    )
    best = "max(IF(previous IS NULL, NULL, struct(chars, previous)))"
    per_level = votes.groupBy("position", "level").agg(
        *aliased_exprs(quoted="sum(chars)", best=best)
    )
    convincing = per_level.where(f"best.chars >= least({min_shared_chars}, quoted / 2)")
    return convincing.groupBy("position").agg(
        *aliased_exprs(parent="min_by(best.previous, level)")
    )
