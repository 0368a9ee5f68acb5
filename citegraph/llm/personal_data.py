"""Finding and masking personal data, including identifiers in formats that no rule describes.

Strict detectors find seed entities. The words around the seeds become lexical patterns, such as
``call me _``, and anything else that looks like an identifier is a candidate with patterns of its own.
Patterns and instances form a graph over the whole corpus, which is scored back and forth as in Agichtein
and Gravano, "Snowball", 2000: a pattern is trusted if most of its instances are known to be of one kind,
and an instance of a trusted pattern becomes known, wherever it occurs.

Only built-in functions are used. Intermediate tables hold hashes and offsets in place of the identifiers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.llm.documents import wrap_with_key, row_key, sanitize_text
from citegraph.llm.spans import (
    bind_once,
    slice_fixed_width,
    encode_fixed_width,
    match_spans,
    array_or_empty,
    replace_spans,
)
from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    materialise,
    materialise_as_parquet,
)

# A run of letters, digits and inner punctuation with a digit or an at sign. Digit groups may be spaced.
CANDIDATE_PATTERN = (
    r"(?:\((?=[0-9]{1,5}\))|(?<![A-Za-z._+-])[A-Za-z._+-]*+)[0-9@]"
    r"(?:[._+/-]?[A-Za-z0-9@]|(?<=[0-9])[ ().-]{1,2}[0-9])*+"
)
MIN_CANDIDATE_LENGTH = 6

CONTEXT_CHARS = 48
MASK_CHAR = "#"


@dataclass(frozen=True)
class Detector:
    """A Java pattern for seeds of one kind, each of which holds a digit or an at sign, and a check on a match."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull

    def seeds(self, text: Column) -> Column:
        """The leftmost non-overlapping matches that pass the check, with their ``kind``."""
        valid = F.filter(
            match_spans(text, self.pattern), lambda span: self.is_valid(span["value"])
        )
        return transform(valid, lambda span: span.withField("kind", lit(self.kind)))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _passes_luhn(value: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), term),
        lit(0),
        lambda a, b: a + b,
    )
    return when(F.length(_extract_digits(value)).between(13, 19), total % 10 == 0)


# Possessive repeats and look-behinds keep these linear in time and off the stack on very long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapSettings:
    """When a pattern is trusted.

    Its support is the summed confidence of its distinct instances of one kind, and its confidence is that
    support over one more than the number of all its instances. Each of the ``iterations`` takes one more step
    away from the seeds, so their number limits how far the meaning of a kind can drift.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    min_support: float = 4.0
    min_confidence: float = 0.7
    iterations: int = 3


@dataclass(frozen=True)
class PersonalDataResult:
    """``spans`` has one row per input row. ``patterns`` has the trusted ones, with kind, support and confidence."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> PersonalDataResult:
    """Give each ``doc_id`` its ``spans``: ``start``, ``end``, ``kind``, ``is_seed`` and ``confidence``, sorted.

    Seeds of different kinds may overlap; a discovered span overlaps no other. An instance counts once for a
    pattern, so copies of a document add no evidence. Between equally likely kinds the last by name wins.
    """
    spans, patterns = _detect_spans(docs, settings)
    return PersonalDataResult(spans.select("row_key.doc_id", "spans"), patterns)


def redact(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """All rows and columns, with each span of `find_personal_data` in ``text`` replaced as in ``[EMAIL]``.

    Other texts, null ones included, are unchanged. A changed text is searched for seeds once more, since one
    entity can hide another: a card number just before an IP address is too long to pass as a card.
    """

    def mask(text: Column, spans: Column) -> Column:
        return replace_spans(
            text, spans, lambda kind, _: concat(lit("["), upper(kind), lit("]"))
        )

    affected = _detect_spans(docs, settings)[0].where("size(spans) > 0").distinct()
    text = col("row.text")
    masked = bind_once(make_valid_utf8(text), lambda own: mask(own, col("spans")))
    checked = bind_once(masked, lambda own: mask(own, _detect_seeds(own, settings)))
    row = col("row").withField(
        "text", when(col("spans").isNull(), text).otherwise(checked)
    )
    return (
        lookup_join(wrap_with_key(docs, row_key()), affected, "row_key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _detect_spans(
    docs: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    require_columns(docs, ["doc_id", "text"], "the document table")
    if settings.iterations < 1:
        raise ValueError("bootstrapping takes at least one iteration")
    text = col("text")
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    marked = materialise(
        texts.select(
            "row_key",
            array_or_empty(
                text.rlike("[0-9@]"), _extract_mentions(text, settings)
            ).alias("mentions"),
        )
    )
    mentions = marked.frame.selectExpr("row_key", "inline(mentions)")
    known, patterns = _bootstrap(mentions, settings)

    accepted = lookup_join(
        mentions.where("kind IS NULL").drop("kind", "patterns"), known, "instance"
    )
    discovered = accepted.groupBy("row_key").agg(
        expr(
            "collect_set(struct(start, end, kind, false AS is_seed, confidence)) AS discovered"
        )
    )
    seeds = """transform(filter(mentions, m -> m.kind IS NOT NULL),
        m -> struct(m.start AS start, m.end AS end, m.kind AS kind, true AS is_seed, 1D AS confidence))"""
    spans = f"sort_array(concat({seeds}, coalesce(discovered, array()))) AS spans"
    return (
        lookup_join(marked.frame, discovered, "row_key", "left").selectExpr(
            "row_key", spans
        ),
        patterns.frame,
    )


def _detect_seeds(text: Column, settings: BootstrapSettings) -> Column:
    return concat(*(detector.seeds(text) for detector in settings.detectors))


def _extract_mentions(text: Column, settings: BootstrapSettings) -> Column:
    """Seeds, and candidates (whose ``kind`` is null), each with a hash of its value and its patterns."""

    def candidates(blanked: Column) -> Column:
        spans = F.filter(
            match_spans(blanked, CANDIDATE_PATTERN),
            lambda span: F.length(span["value"]) >= MIN_CANDIDATE_LENGTH,
        )
        return transform(
            spans, lambda span: span.withField("kind", lit(None).cast("string"))
        )

    def described(wide: Column, span: Column) -> Column:
        hashed = span.withField("instance", xxhash64(lower(span["value"])))
        return hashed.withField(
            "patterns", _extract_context_patterns(wide, span)
        ).dropFields("value")

    def around(seeds: Column, blanked: Column) -> Column:
        spans = concat(seeds, candidates(blanked))
        return bind_once(
            encode_fixed_width(blanked),
            lambda wide: transform(spans, lambda span: described(wide, span)),
        )

    def with_seeds(seeds: Column) -> Column:
        blanked = replace_spans(
            text, seeds, lambda _, length: repeat(lit(MASK_CHAR), length)
        )
        return bind_once(blanked, lambda own: around(seeds, own))

    return bind_once(_detect_seeds(text, settings), with_seeds)


def _extract_context_patterns(wide: Column, span: Column) -> Column:
    """The one or two words on either side of a span, in lower case and with 0 for any number or seed."""

    def words(start: Column, end: Column) -> Column:
        plain = regexp_replace(
            lower(slice_fixed_width(wide, start, end)), f"[0-9{MASK_CHAR}]+", " 0 "
        )
        return regexp_extract_all(plain, lit(r"[\p{L}\p{M}]+|0"), 0)

    def shapes(near: Column) -> Column:
        left, far_left, right, far_right = (
            get(near[side], step) for side in ("left", "right") for step in (0, 1)
        )
        slot, space = lit("_"), lit(" ")
        return array(
            concat(left, space, slot),
            concat(far_left, space, left, space, slot),
            concat(left, space, slot, space, right),
            concat(slot, space, right, space, far_right),
        )

    left = reverse(words(span["start"] - CONTEXT_CHARS, span["start"])).alias("left")
    right = words(span["end"], span["end"] + CONTEXT_CHARS).alias("right")
    return F.filter(
        bind_once(struct(left, right), shapes), lambda pattern: pattern.rlike(r"\p{L}")
    )


def _bootstrap(
    mentions: DataFrame, settings: BootstrapSettings
) -> tuple[MaterialisedTable, MaterialisedTable]:
    """The known instances and the trusted patterns, once no new instance turns up or the iterations are over."""
    graph = materialise(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    ).frame
    certain = aliased_exprs(confidence="1D", kind="max(kind)")
    known = seeds = materialise(
        mentions.where("kind IS NOT NULL").groupBy("instance").agg(*certain)
    )
    for _ in range(settings.iterations):
        patterns = materialise(_select_trusted_patterns(graph, known, settings))
        if not patterns.rows:
            break
        # An instance is wrong only if every pattern that proposes it is. Rounding hides the order of summation.
        proposals = lookup_join(graph, patterns, "pattern").groupBy("instance", "kind")
        proposed = proposals.agg(
            *aliased_exprs(confidence="round(1 - exp(sum(log1p(-confidence))), 9)")
        )
        best = (
            proposed.unionByName(seeds.frame)
            .groupBy("instance")
            .agg(*aliased_exprs(best="max(struct(confidence, kind))"))
        )
        earlier = known
        known = materialise_as_parquet(best.select("instance", "best.*"))
        if known.rows == earlier.rows:
            break
    return known, patterns


def _select_trusted_patterns(
    graph: DataFrame, known: MaterialisedTable, settings: BootstrapSettings
) -> DataFrame:
    per_kind = lookup_join(graph, known, "instance", "left").groupBy("pattern", "kind")
    supports = per_kind.agg(
        *aliased_exprs(instances="count(1)", support="round(sum(confidence), 9)")
    )
    best = supports.groupBy("pattern").agg(
        *aliased_exprs(instances="sum(instances)", best="max(struct(support, kind))")
    )
    scored = best.selectExpr(
        "pattern",
        "best.kind",
        "best.support",
        "best.support / (instances + 1) AS confidence",
    )
    return scored.where(
        f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
    )
