"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import itertools
import re
from functools import cache

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    replace_random_words,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import decontamination, queries
from wakeline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = generate_text("question", 40)


def replace_words_at(text, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


@cache
def hashed_words(text):
    return np.array([hash(word) for word in re.findall(r"[^\W_]+", text.lower())])


def has_ngram_overlap(text, item):
    """Return whether `text` and `item` share a 13-word window with at most two substitutions."""
    item_hashes = hashed_words(item)
    text_hashes = hashed_words(text)
    if min(len(item_hashes), len(text_hashes)) < 13:
        return False
    match_matrix = (item_hashes[:, None] == text_hashes).astype(np.int8)
    return (
        sum(
            match_matrix[i : len(item_hashes) - 12 + i, i : len(text_hashes) - 12 + i]
            for i in range(13)
        ).max()
        >= 11
    )


@pytest.fixture(
    params=[decontamination.MAX_SEED_PLACES, 0], ids=["plain seeds", "extended seeds"]
)
def either_seeds(request, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SEED_PLACES", request.param)


def test_matches_at_most_two_substitutions_at_any_position(spark, either_seeds):
    item = generate_text("item", 13)
    cases = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 5)} {replace_words_at(item, positions)}")
        for doc_id, positions in enumerate(cases)
    ]
    flagged_df = flag_contaminated(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA),
    )
    expected = [
        (
            (True, [7], 13 - len(positions), [])
            if len(positions) <= 2
            else (False, [], 0, [])
        )
        for positions in cases
    ]
    assert [row[2:] for row in flagged_df.orderBy("doc_id").collect()] == expected


def test_allowed_substitutions_scale_with_short_item_length(spark, either_seeds):
    items = {
        length: " ".join(f"w{length}x{position}" for position in range(length))
        for length in range(1, 14)
    }
    max_substitutions = dict(zip(items, [0] * 6 + [1] * 6 + [2]))
    cases = [
        (n, positions)
        for n in items
        for count in range(3)
        for positions in itertools.combinations(range(n), count)
    ]
    rows = [
        (
            doc_id,
            f"{'before ' * (doc_id % 3)}{replace_words_at(items[n], positions)}{' after' * (doc_id % 2)}",
        )
        for doc_id, (n, positions) in enumerate(cases)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    benchmark = spark.createDataFrame(items.items(), BENCHMARK_SCHEMA)
    flagged_df = flag_contaminated(docs, benchmark, OverlapRule(min_words=1))
    expected = [
        (
            (True, [n], n - len(positions))
            if len(positions) <= max_substitutions[n]
            else (False, [], 0)
        )
        for n, positions in cases
    ]
    assert [row[2:5] for row in flagged_df.orderBy("doc_id").collect()] == expected


def test_very_short_item_is_reported_but_drops_only_full_text_matches(spark):
    seven_word_item = generate_text("seven", 7)
    docs = spark.createDataFrame(
        enumerate(["far in the north", "In.", f"in {seven_word_item} again"]),
        DOCUMENTS_SCHEMA,
    )
    benchmark = spark.createDataFrame(
        [(1, "in"), (7, seven_word_item)], BENCHMARK_SCHEMA
    )
    flagged_rows = flag_contaminated(docs, benchmark).orderBy("doc_id").collect()
    assert [row[2:] for row in flagged_rows] == [
        (False, [], 0, [1]),
        (True, [1], 1, []),
        (True, [7], 7, [1]),
    ]
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [0]


def test_overlap_reports_word_offsets(spark):
    text = f"{generate_text(1, 10)}\n\n{replace_words_at(QUESTION, [20]).upper().replace(' ', ', ')}! {generate_text(2, 10)}"
    docs = spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA)
    benchmark = spark.createDataFrame([(7, QUESTION)], BENCHMARK_SCHEMA)
    assert [row.asDict() for row in find_overlaps(docs, benchmark).collect()] == [
        {
            "doc_id": 1,
            "item_id": 7,
            "start_word": 10,
            "end_word": 50,
            "n_equal": 39,
            "contaminates": True,
        }
    ]


def test_finds_all_alignments_in_long_repetitive_text(spark):
    docs = spark.createDataFrame([(1, "la " * 20_000)], DOCUMENTS_SCHEMA)
    overlaps_df = find_overlaps(
        docs, spark.createDataFrame([(7, "la " * 40)], BENCHMARK_SCHEMA)
    )
    spans = [
        (max(shift, 0), min(shift + 40, 20_000))
        for shift in range(13 - 40, 20_000 - 13 + 1)
    ]
    assert to_multiset(overlaps_df.collect()) == to_multiset(
        (1, 7, start, end, end - start, True) for start, end in spans
    )


def test_handles_widely_leaked_item_without_broadcast_joins(strained_spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 7)} {replace_random_words(QUESTION, doc_id, doc_id % 20)}",
        )
        for doc_id in range(200)
    ]
    docs = strained_spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    benchmark = strained_spark.createDataFrame([(7, QUESTION)], BENCHMARK_SCHEMA)
    clean_rows = [row for row in rows if not has_ngram_overlap(row[1], QUESTION)]
    assert 10 < len(clean_rows) < 150 and to_multiset(
        drop_contaminated(docs, benchmark).collect()
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_common_phrase_produces_no_spurious_alignments(session, request, monkeypatch):
    spark = request.getfixturevalue(session)
    captured_dfs = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda *args: captured_dfs.append(original_alignments(*args))
        or captured_dfs[0],
    )

    def make_text_with_common_phrase(prefix):
        unique_words = [f"{prefix}x{position}" for position in range(36)]
        return " ".join(
            [
                *unique_words[:28],
                "which one of the following four statements is not true",
                *unique_words[28:],
            ]
        )

    items = [
        (item_id, make_text_with_common_phrase(f"item{item_id}"))
        for item_id in range(400)
    ]
    rows = [
        (doc_id, make_text_with_common_phrase(f"doc{doc_id}")) for doc_id in range(400)
    ]
    # These documents contain the common phrase plus one more item word, separated by two substituted words.
    rows += [(400, replace_words_at(" ".join(items[5][1].split()[28:41]), [10, 11]))]
    rows += [
        (
            401,
            f"{generate_text(1, 50)} {replace_words_at(' '.join(items[6][1].split()[25:38]), [1, 2])}",
        )
    ]
    overlaps_df = find_overlaps(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert to_multiset(overlaps_df.collect()) == to_multiset(
        [(400, 5, 0, 13, 11, True), (401, 6, 50, 63, 11, True)]
    )
    assert captured_dfs[0].count() == 2


def test_handles_edge_cases_with_conflicting_columns(spark):
    short_item = generate_text("short", 8)
    null_id_item = generate_text("nameless", 20)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, short_item),
        (4, "yes or no"),
        (5, None),
        (6, ""),
        (None, null_id_item),
    ]
    expected = [
        (1, None, False, ()),
        (2, "", False, ()),
        (3, QUESTION, True, (1, 2)),
        (3, QUESTION, True, (1, 2)),
        (3, "a clean text under the same id", False, ()),
        (None, f"{short_item} {QUESTION}", True, (1, 2, 3)),
        (None, "yes or no", True, (4,)),
        (None, "yes and no", False, ()),
        (5, replace_words_at(short_item, [4]), True, (3,)),
        (5, replace_words_at(short_item, [4, 6]), False, ()),
        (6, null_id_item, True, ()),
        (7, " ".join(QUESTION.split()[:12]), False, ()),
        (8, f"{generate_text('long', 100_000)} {QUESTION}", True, (1, 2)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([row[:2] for row in expected], DOCUMENTS_SCHEMA),
        "row",
        "doc",
        "item_ids",
    )
    flagged_rows = flag_contaminated(
        docs,
        with_conflicting_columns(
            spark.createDataFrame(items, BENCHMARK_SCHEMA), "item"
        ),
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.contaminated, tuple(row.item_ids))
        for row in flagged_rows
    ) == to_multiset(expected)


def test_handles_empty_documents_or_benchmark(spark):
    docs = spark.createDataFrame([(1, QUESTION)], DOCUMENTS_SCHEMA)
    benchmark = spark.createDataFrame([(1, QUESTION)], BENCHMARK_SCHEMA)
    assert flag_contaminated(docs.where("false"), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.where("false")).collect() == docs.collect()


def test_rejects_masks_that_could_miss_overlaps():
    OverlapRule(masks=("11010011",))
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("11111",))


def test_benchmark_leaks_match_reference_on_stored_corpus(spark, stored_dir):
    items = sorted(read_parquet_rows(stored_dir, "benchmark", "item_id", "text"))
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id, item in items if has_ngram_overlap(text, item)
        )
        for doc_id, text in read_parquet_rows(stored_dir, "documents", "doc_id", "text")
    }
    leaks_df = queries.benchmark_leaks(spark, stored_dir)
    assert {row.doc_id: row["items"] for row in leaks_df.collect()} == expected
    assert any(expected.values()) and not uses_python_udf(leaks_df)
