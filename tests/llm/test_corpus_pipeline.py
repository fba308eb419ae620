"""Tests for the corpus pipeline stages, using a synthetic corpus with known cases for each filter."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
QUESTION = generate_text("question", 30)

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 150), "aa", f"source {min(doc_id % 5, 2)}", 900)
    for doc_id in range(100)
]
CLEAN_ROWS += [
    (100, generate_text(100, 60), None, None, None),
    (None, generate_text(101, 60), "aa", "source 0", 1),
]
CLEAN_ROWS += [(102, generate_text(102, 20_000), "aa", "source 1", 1)]
UNKNOWN_LANGUAGE_ROWS = [
    (200 + i, text, "aa", "source 0", 0) for i, text in enumerate([None, "", "12 34"])
]
UNKNOWN_LANGUAGE_ROWS += [(203, "Привет, мир", None, "source 0", 11)]
DUPLICATE_ROWS = [
    CLEAN_ROWS[3],
    (300, *CLEAN_ROWS[4][1:]),
    (301, replace_random_words(CLEAN_ROWS[5][1], 0, 2), *CLEAN_ROWS[5][2:]),
]
CONTAMINATED_ROWS = [
    (
        400,
        f"{generate_text(400, 80)} {replace_random_words(QUESTION, 0, 2)} {generate_text(401, 9)}",
        "aa",
        "source 2",
        1,
    )
]


def write_tables(spark, folder, rows):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "score",
        "component_id",
        "shuffle_key",
        "doc",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + UNKNOWN_LANGUAGE_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
    )


@pytest.fixture(scope="module")
def after(spark, folder):
    """Return each stage's output rows, keyed by stage name and preserving row order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, folder)
        rows_by_stage[name] = result_df.collect()
        result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return rows_by_stage


def test_each_filter_drops_only_expected_rows(after):
    assert to_multiset(after["language_id"]) == to_multiset(
        CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    )
    assert to_multiset(after["near_duplicates"]) == to_multiset(
        CLEAN_ROWS + CONTAMINATED_ROWS
    )
    assert to_multiset(after["decontamination"]) == to_multiset(CLEAN_ROWS)


def test_mix_resamples_documents_without_modifying_them(after):
    counts = to_multiset(after["source_mix"])
    assert set(counts) < set(CLEAN_ROWS) and max(counts.values()) > 1


def test_tokens_are_stored_contiguously_in_mix_order(after):
    token_rows = sorted(after["token_files"], key=lambda row: row.start)
    assert [row.doc_id for row in token_rows] == [
        row.doc_id for row in after["source_mix"]
    ]
    assert [row.start for row in token_rows] == [
        0,
        *(row.start + row.n_tokens for row in token_rows[:-1]),
    ]


def test_end_to_end_run_matches_stage_by_stage_output(spark, folder, after):
    assert to_multiset(corpus_pipeline.run(spark, folder).collect()) == to_multiset(
        after["token_files"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
