"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, PII masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All stages but the last preserve their input columns. Null and empty
texts fail the quality rules; later stages treat any they receive as empty. Every stage accepts an empty
table, and extra columns are passed through regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_TABLE
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from citegraph.llm import byte_bpe, decontamination, personal_data, quality, simhash
from citegraph.llm.queries import (
    MULTILINGUAL_RANKS,
    token_digests,
    resolve_tokenizer_path,
)
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.runtime.session import build_session
from citegraph.sources.tables import read_table, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality thresholds for their language and source. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each document's text and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids``."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        resolve_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return byte_bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("personal_data", mask_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage for the next stage to read."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a table of documents and encode it as token ids."
    )
    parser.add_argument(
        "input", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="path of the new Parquet table")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
