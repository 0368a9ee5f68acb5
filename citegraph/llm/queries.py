"""Query entry points for the text operators, each taking ``(spark, data_dir)``.

Queries read the ``documents``, ``benchmark`` and ``labels`` tables from ``data_dir``, and tokenizer files
from the local directory set in the ``TOKENIZER_DIR`` environment variable. Large outputs are reported as
digests so that two runs or two systems can be compared row by row.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from citegraph.llm import byte_bpe, quality
from citegraph.llm.decontamination import find_contamination
from citegraph.llm.json_tokenizer import JsonTokenizer
from citegraph.llm.language import identify_language, train_languages
from citegraph.llm.personal_data import DETECTORS, find_personal_data
from citegraph.llm.secret_ledger import BASE_RULES, RULES, SecretLedger
from citegraph.llm.simhash import near_duplicate_groups
from citegraph.llm.token_files import read_token_files, write_token_files
from citegraph.llm.toxicity import score_toxicity, train_toxicity
from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its location."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials using a new ledger. Spans are sorted by start offset."""
    ledger = SecretLedger(spark, new_scratch_folder(spark, "secret-ledger"))
    findings_df = ledger.scan(_read_documents(spark, data_dir), by=["doc_id"]).findings
    base_kinds = [rule.kind for rule in BASE_RULES]
    kinds = [rule.kind for rule in RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(base_kinds))
    return findings_df.select(
        "doc_id", *_span_report(base_spans, base_kinds, kinds, order=("start", "rank"))
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document: seed counts and all spans sorted by kind."""
    findings_df = find_personal_data(_read_documents(spark, data_dir)).spans
    kinds = [detector.kind for detector in DETECTORS]
    seeds = F.filter("spans", lambda span: span["is_seed"])
    discovered_count = (size("spans") - size(seeds)).cast("long").alias("n_discovered")
    return findings_df.select(
        "doc_id",
        *_span_report(seeds, kinds, kinds, order=("rank", "start")),
        discovered_count,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        resolve_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return byte_bpe.encode(
        _read_documents(spark, data_dir), tokenizer, round_trip=True
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of the ``token_ids`` (in decimal) and the ``decoded`` bytes."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and report each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    tokenizer = JsonTokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    write_token_files(_read_documents(spark, data_dir), output_dir, tokenizer, END_ID)
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training.

    ``rejected`` flags predictions whose ``margin`` is too small to be reliable.
    """
    docs_df = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(2, of=4).alias("held_out")
    )
    return identify_language(
        docs_df, train_languages(docs_df.where("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "best_lang AS lang_pred",
        "lang_score AS score",
        "lang_margin AS margin",
        "language != best_lang AS rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic, holding out 20% of the documents from training."""
    docs_df = _read_documents(spark, data_dir).select(
        "doc_id", "text", _in_fold(0, of=5).alias("held_out")
    )
    labels_df = (
        read_table(spark, data_dir, "labels")
        .where(~_in_fold(0, of=5))
        .select("doc_id", "toxic")
    )
    return score_toxicity(
        docs_df, train_toxicity(lookup_join(docs_df, labels_df, "doc_id"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "CAST(toxicity >= 0.5 AS INT) AS predicted",
        "concat_ws(',', transform(toxic_passages, passage -> concat(passage.start, ':', passage.end))) AS passages",
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return quality.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _span_report(
    base_spans: Column,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    order: Sequence[str],
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, then all ``spans`` as comma-separated ``kind:start:end``.

    ``order`` sets the precedence of the sort keys ``start`` and ``rank`` (the kind's position in ``kinds``).
    """

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "start": span["start"],
            "rank": array_position(lit(list(kinds)), span["kind"]),
        }
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(*(sort_keys[name].alias(name) for name in order), label)

    def format_spans(spans: Column) -> Column:
        return concat_ws(",", sort_array(transform(spans, to_sort_struct))["label"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_spans, base_kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    ]
