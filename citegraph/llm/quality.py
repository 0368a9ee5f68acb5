"""Quality rules whose cutoffs adapt to each language and source.

What is an odd share of symbols in news is usual in source code, and German words are longer than English
ones. So each rule's measure is sketched per group, and a document fails the rule only if it lies far
outside its own group's quartiles. Unlike a cut at some percentile, this rejects nothing from a group
that is all clean, and all the junk of a group as long as that is under a quarter on any one measure.

Only built-in functions are used. The texts are read once to measure them and are never shuffled for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expr,
    length,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    to_json,
    when,
)

from citegraph.functions.columns import aliased_exprs, quote_identifier, require_columns
from citegraph.llm import quantile_sketch
from citegraph.llm.documents import row_key, sanitize_text, drop_rejected_rows
from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import materialise

# Java patterns, in which white space is that of ASCII alone.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"

# The three classes above lie within this one, so they are counted on the small part of a text that it leaves.
NON_LOWERCASE_PATTERN = "[^a-z ]"

# No group's habits excuse a text that is this short or this repetitive.
BASE_FAILURE_PREDICATE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_others",
)

# From ``words`` to the places of the three-word windows that recur. Each window is first one integer, its hash
# above its place, since those sort fast. Only the windows that share a hash are then compared by their words.
REPEAT_DETECTION_EXPRS = {
    "hashed": """sort_array(transform(slice(words, 3, size(words)),
        (third, i) -> shiftleft(xxhash64(words[i], words[i + 1], third), 32) | i))""",
    "suspects": """transform(
        filter(hashed, (own, i) -> own >> 32 IN (get(hashed, i - 1) >> 32, get(hashed, i + 1) >> 32)),
        own -> int(own - (own >> 32 << 32)))""",
    "windows": """sort_array(transform(suspects,
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS place)))""",
    "repeats": """sort_array(
        filter(windows, (own, i) -> own.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)).place)""",
}


@dataclass(frozen=True)
class QualityRule:
    """A measure, as SQL over `COUNTS`. ``slack`` widens its limits, for groups in which it hardly varies."""

    name: str
    measure: str
    slack: float
    has_lower_limit: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.6, has_lower_limit=True),
    QualityRule("symbols", "n_symbols / n_words", 0.1),
    QualityRule("capitals", "n_capitals / word_chars", 0.1),
    QualityRule("non_letters", "n_others / word_chars", 0.2),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.5),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.45),
)


@dataclass(frozen=True)
class QualitySettings:
    """``groups`` run from coarse to fine. Limits lie ``spreads`` interquartile ranges beyond the quartiles.

    A group with fewer than ``min_documents`` is judged by the next coarser one, at last by the whole corpus.
    """

    rules: tuple[QualityRule, ...] = RULES
    groups: tuple[str, ...] = ("lang", "source")
    spreads: float = 3.0
    min_documents: int = 100


def assess_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """One row per input row: ``doc_id``, `COUNTS`, ``base_failed``, ``kept`` and the names in ``failed_rules``.

    A null language or source is a group like any other. A text without words fails the base rules and
    enters no sketch. A value equal to a limit passes. Repeated rows each count, and get the same verdict.
    """
    return _evaluate_rules(docs, settings).select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """The rows that `assess` keeps, with all their columns."""
    return drop_rejected_rows(
        docs,
        _build_row_key(settings),
        _evaluate_rules(docs, settings).where("NOT kept"),
    )


def measure(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """The ``row_key``, the ``scope`` (its group values, as a list) and the `COUNTS` of every row."""
    require_columns(docs, ["doc_id", "text", *settings.groups], "the document table")
    texts = docs.select(
        _build_row_key(settings),
        _build_scope(settings).alias("scope"),
        sanitize_text().alias("text"),
    )
    steps = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "conspicuous": concat_ws(
            "", regexp_extract_all("text", lit(NON_LOWERCASE_PATTERN), 0)
        ),
        **{name: expr(step) for name, step in REPEAT_DETECTION_EXPRS.items()},
    }
    for name, step in steps.items():
        texts = texts.withColumn(name, step)
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("conspicuous", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            """aggregate(
            transform(repeats, (place, i) -> least(3, get(repeats, i + 1) - place)), 0, (a, b) -> a + b)"""
        ),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("conspicuous", lit(UPPERCASE_PATTERN)),
        "n_others": regexp_count("conspicuous", lit(NON_LETTER_PATTERN)),
    }
    return texts.select(
        "row_key",
        "scope",
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
    )


def sketch_metrics(
    measured: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """A sketch for each ``scope`` and ``rule``. The sketches of several deliveries may be appended."""
    values = measured.where("n_words > 0").select(
        "scope", explode(_build_metric_map(settings)).alias("rule", "value")
    )
    return quantile_sketch.build_sketches(values, ["scope", "rule"], col("value"))


def fit_thresholds(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """For every scope that is large enough, coarser ones included, ``limits``: rule to ``low`` and ``high``."""
    every_level = expr(
        "explode(transform(sequence(0, size(scope)), depth -> slice(scope, 1, depth)))"
    )
    merged = quantile_sketch.merge(
        sketches.withColumn("scope", every_level), ["scope", "rule"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "rule"], lower=0.25, upper=0.75
    )
    lower, upper = col("lower"), col("upper")
    slack = create_map(
        *(
            lit(part)
            for rule in settings.rules
            for part in (rule.name, float(rule.slack))
        )
    )
    reach = settings.spreads * (upper - lower) + slack[col("rule")]
    has_lower_limit = col("rule").isin(
        [rule.name for rule in settings.rules if rule.has_lower_limit]
    )
    limit = struct(
        when(has_lower_limit, lower - reach).alias("low"), (upper + reach).alias("high")
    )
    trusted = quartiles.where(f"count >= {settings.min_documents} OR size(scope) = 0")
    return trusted.groupBy("scope").agg(
        map_from_entries(collect_list(struct("rule", limit))).alias("limits")
    )


def apply_thresholds(
    measured: DataFrame,
    limits: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept``, by the limits of each row's finest scope that has any."""
    limits = materialise(limits).frame
    depths = range(len(settings.groups), -1, -1)
    judged = measured
    for depth in depths:
        level = limits.where(f"size(scope) = {depth}").selectExpr(
            "scope AS level", f"limits AS limits_{depth}"
        )
        judged = lookup_join(
            judged.withColumn("level", F.slice("scope", 1, depth)),
            level,
            "level",
            "left",
        )
    own_limits = coalesce(*(f"limits_{depth}" for depth in depths))
    broken = map_filter(
        _build_metric_map(settings),
        lambda rule, value: (value < own_limits[rule]["low"])
        | (value > own_limits[rule]["high"]),
    )
    failed_rules = when(col("n_words") > 0, map_keys(broken)).otherwise(array())
    verdicts = judged.select(
        *measured.columns,
        *aliased_exprs(base_failed=BASE_FAILURE_PREDICATE),
        failed_rules.alias("failed_rules"),
    )
    return verdicts.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _evaluate_rules(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    measured = materialise(measure(docs, settings)).frame
    return apply_thresholds(
        measured, fit_thresholds(sketch_metrics(measured, settings), settings), settings
    )


def _build_metric_map(settings: QualitySettings) -> Column:
    pairs = (
        (lit(rule.name), expr(rule.measure).cast("double")) for rule in settings.rules
    )
    return create_map(*(part for pair in pairs for part in pair))


def _build_scope(settings: QualitySettings) -> Column:
    return array(
        *(col(quote_identifier(name)).cast("string") for name in settings.groups)
    ).cast("array<string>")


def _build_row_key(settings: QualitySettings) -> Column:
    return row_key(to_json(_build_scope(settings)))
