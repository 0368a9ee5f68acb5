"""End-to-end tests for the predefined queries and the corpus pipeline."""

import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from citegraph.llm import queries
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import table


@pytest.fixture(scope="module")
def texts(medium_tables) -> dict[int, str]:
    docs = pd.read_parquet(f"{medium_tables}/documents.parquet").sort_values("doc_id")
    return dict(zip(docs.doc_id.tolist(), docs.text))


def join_with_table(df, data_dir: str, table_name: str) -> pd.DataFrame:
    return df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_findings, plain.find_secrets, ["assign", "access", "hex"]),
        (
            queries.personal_data_findings,
            plain.personal_data,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_counts_and_digests(spark, medium_tables, texts, query, find, kinds):
    def summarize_spans(spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            plain.sha256(serialized),
            serialized,
        )

    expected = [
        (doc_id, *summarize_spans(find(text))) for doc_id, text in texts.items()
    ]
    assert_rows(query(spark, medium_tables).drop("n_discovered"), expected)


def test_bpe_digests(spark, medium_tables, texts):
    token_ids = {
        doc_id: plain.load_multilingual_encoding().encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    expected = [
        (
            n,
            len(token_ids[n]),
            plain.sha256(",".join(map(str, token_ids[n]))),
            plain.sha256(texts[n]),
        )
        for n in texts
    ]
    assert_rows(queries.bpe_round_trip(spark, medium_tables), expected)


def test_token_file_checksums(spark, medium_tables, texts):
    token_ids = [
        plain.load_reference_tokenizer().encode(text, add_special_tokens=False).ids
        + [2]
        for text in texts.values()
    ]
    checksums = [
        zlib.crc32(np.array(doc_token_ids, "<u4")) for doc_token_ids in token_ids
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows(queries.token_file_contents(spark, medium_tables), list(expected))


def test_near_duplicates(spark, medium_tables, texts):
    hashes = {doc_id: plain.compute_simhash(text) for doc_id, text in texts.items()}
    clusters = plain.find_hamming_clusters(hashes.values(), 3)
    expected = [
        (n, f"{value:016x}", min(m for m in hashes if hashes[m] in clusters[value]))
        for n, value in hashes.items()
    ]
    assert_rows(
        queries.near_duplicates(spark, medium_tables).drop("component_size"), expected
    )


def test_contamination_finds_all_exact_matches_with_few_extras(
    spark, medium_tables, texts
):
    items = pd.read_parquet(f"{medium_tables}/benchmark.parquet")
    exact_matches = {
        (n, item.item_id)
        for item in items.itertuples()
        for n, text in texts.items()
        if item.text in text
    }
    actual = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_contamination(spark, medium_tables).collect()
    }
    assert exact_matches <= actual and len(actual) <= 1.1 * len(exact_matches)


def test_quality_assessments_match_labels(spark, medium_tables, texts):
    quality_df = queries.quality_assessments(spark, medium_tables)
    assert_rows(
        quality_df.select(quality_df.columns[:6]),
        [(n, *plain.compute_quality_counts(text)) for n, text in texts.items()],
    )
    labelled = join_with_table(
        quality_df.where("n_words >= 50"), medium_tables, "labels"
    )
    assert (labelled.kept == labelled.quality).mean() > 0.99


def test_language_accuracy_on_held_out_documents(spark, medium_tables):
    predictions = join_with_table(
        queries.predicted_languages(spark, medium_tables), medium_tables, "documents"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_toxicity_error_rates_on_held_out_documents(spark, medium_tables):
    predictions = join_with_table(
        queries.toxicity_scores(spark, medium_tables), medium_tables, "labels"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    positive_rate_by_label = (
        predictions[predictions.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[0] < 0.05 and positive_rate_by_label[1] > 0.8


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic benchmark item and email address.
    item = generate_text(500, 30)
    email = "someone@example.org"
    retained_texts = {n: generate_text(n) for n in range(30)} | {
        30: f"{generate_text(30)} {email}"
    }
    dropped_rows = [
        (40, generate_text(40).upper()),
        (41, None),
        (42, retained_texts[3].replace(" ", "  ")),
        (43, f"{generate_text(43)} {item}"),
    ]
    make_documents_df(spark, [*retained_texts.items(), *dropped_rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "item_id bigint, text string", [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {
        row.doc_id: plain.load_multilingual_encoding().decode(row.token_ids)
        for row in rows
    }
    assert len(rows) == len(retained_texts) and decoded == retained_texts | {
        30: f"{generate_text(30)} [EMAIL]"
    }


EXPECTED_DROP_COUNTS = {"quality_rules": 7, "simhash_near_dedup": 4}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_tables, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, small_tables)
    empty_result = stage(spark, with_conflicting_columns(no_docs), small_tables)
    assert len(result.collect()) == len(
        make_edge_case_rows()
    ) - EXPECTED_DROP_COUNTS.get(name, 0)
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)
    assert result.dtypes == odd_docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
