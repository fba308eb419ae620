"""Test suffix-array deduplication against a brute-force index of all fixed-length substrings."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    replace_random_words,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import bucket_pointers, queries
from wakeline.llm.suffix_dedup import remove_duplicate_substrings


def brute_force_dedup(rows, window_size=50):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - window_size + 1):
            first_doc_ids.setdefault(content[start : start + window_size], doc_id)
    for doc_id, content in contents:
        spans = []
        for start in range(len(content) - window_size + 1 if doc_id is not None else 0):
            if first_doc_ids[content[start : start + window_size]] < doc_id:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + window_size,
                    )
                )
        bounds = [0, *itertools.chain(*spans), len(content)]
        yield doc_id, len(content), tuple(spans), b"".join(
            content[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def collect_dedup_results(df):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def make_edge_case_rows():
    passage = generate_text("passage", 60)
    base = generate_text("base", 300)
    long_text = generate_text("long", 12_000)
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {passage} {generate_text(-doc_id, 5)}")
        for doc_id in range(100, 140)
    ]
    rows += [
        (doc_id, replace_random_words(base, doc_id, 4)) for doc_id in range(200, 215)
    ]
    rows += [
        (5, base),
        (6, base),
        (6, base),
        (-3, base[100:400]),
        (None, base),
        (None, None),
        (7, None),
        (8, ""),
    ]
    rows += [
        (9, "short"),
        (10, "short"),
        (11, "a" * 49),
        (12, "a" * 50),
        (13, "a" * 3000),
        (14, "ab" * 500),
    ]
    rows += [
        (15, generate_text("twin", 40)),
        (15, generate_text("twin", 50)),
        (16, generate_text("own", 30) * 3),
        (17, "\0" * 70),
        (18, "\0" * 60),
    ]
    return rows + [
        (20, long_text),
        (19, long_text[40_000:40_200]),
        (21, replace_random_words(long_text, 1, 30)),
        (22, "ba" * 40),
    ]


def test_removes_shared_substring_from_later_document_only(spark):
    shared = "0123456789" * 5
    rows = [
        (2, f"<<{shared}>>"),
        (1, f"[{shared}]"),
        (3, shared[:49]),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    assert collect_dedup_results(
        remove_duplicate_substrings(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ) == to_multiset(
        [
            (2, 54, ((2, 52),), b"<<>>"),
            *((doc_id, len(text), (), text.encode()) for doc_id, text in rows[1:]),
        ]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "block",
        "variant",
        "spans",
        "content",
    )
    assert collect_dedup_results(remove_duplicate_substrings(docs)) == to_multiset(
        brute_force_dedup(make_edge_case_rows())
    )


@pytest.mark.parametrize("size", [11, 50])
def test_splitting_hot_buckets_and_long_texts_preserves_results(strained_spark, size):
    docs = strained_spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    assert collect_dedup_results(
        remove_duplicate_substrings(docs, size, hot_bucket=3, piece_bytes=700)
    ) == to_multiset(brute_force_dedup(make_edge_case_rows(), size))


def test_handles_bucket_spanning_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = make_edge_case_rows()[:55]
    assert collect_dedup_results(
        remove_duplicate_substrings(session.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ) == to_multiset(brute_force_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_stored_corpus_matches_brute_force(spark, stored_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_dedup(
            read_parquet_rows(stored_dir, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, stored_dir).collect()
    ) == to_multiset(expected)


def rank_substrings(data, starts, length):
    substrings = [data[start : start + length] for start in starts]
    ranks = {substring: rank for rank, substring in enumerate(sorted(set(substrings)))}
    return [ranks[substring] for substring in substrings]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 9]), min_size=30, max_size=120
    ),
    st.integers(8, 30),
)
def test_bucket_pointer_refinement_matches_naive_sort(fragments, length):
    data = b"".join(fragments)
    starts = np.arange(len(data) - length + 1)
    ranks = bucket_pointers.rank_prefixes(np.frombuffer(data, np.uint8), starts, length)
    assert ranks.tolist() == rank_substrings(data, starts, length)


def test_bucket_pointer_refinement_preserves_order_across_batches(monkeypatch):
    monkeypatch.setattr(bucket_pointers, "WAVE_SUFFIXES", 16)
    rng = random.Random(0)
    data = b"".join(
        rng.choices([b"abcabcabcabc", b"abcabcabcabd", b"aaaaaaaaaaaaaaaaaaaa"], k=400)
    )
    starts = np.array(sorted(rng.sample(range(len(data) - 49), 3000)))
    ranks = bucket_pointers.rank_prefixes(np.frombuffer(data, np.uint8), starts, 50)
    assert ranks.tolist() == rank_substrings(data, starts, 50)
