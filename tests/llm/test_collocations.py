"""Tests for collocation mining against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import to_multiset, with_conflicting_columns
from wakeline.llm import phrase_counts
from wakeline.llm.collocations import mine_collocations, score_phrases
from wakeline.llm.phrase_counts import count_frequent_phrases

SCHEMA = "lang STRING, text STRING"
COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        "New York",
        "new",
        "ad hoc",
        "Über",
        "über",
        "a",
        "a\tb",
        "it's so",
        "\x1f",
        "as a rule of thumb",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice("       \t,.\n\v") for _ in range(60))
        for _ in range(40)
    ]
    edge_cases = [
        ("en", None),
        ("en", ""),
        ("xx", " .,"),
        (None, "la " * 700),
        ("und", "la la"),
        ("solo", "one"),
    ]
    return [(rng.choice(["en", "de", None]), text) for text in texts] * 2 + edge_cases


def count_ngrams(rows):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (offset, offset + size)
                for size in range(1, 5)
                for offset in range(len(words) - size + 1)
            )
            counts.update(
                (lang or "und", " ".join(words[start:end])) for start, end in spans
            )
    return counts


def brute_force_collocations(rows, min_count, top):
    counts = count_ngrams(rows)
    for lang in {lang for lang, _ in counts}:
        lang_counts, scored = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }, []
        candidates = {
            phrase: count
            for phrase, count in lang_counts.items()
            if " " in phrase and count >= min_count
        }
        for phrase, count in candidates.items():
            words = phrase.split(" ")
            split_counts = [
                (
                    lang_counts[" ".join(words[:split])],
                    lang_counts[" ".join(words[split:])],
                )
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            superphrase_counts = (
                n
                for longer, n in candidates.items()
                if longer != phrase and f" {phrase} " in f" {longer} "
            )
            if 100 * max(superphrase_counts, default=0) < 80 * count:
                scored.append(
                    (
                        -(2_000_000 * count // (left + right)),
                        -count,
                        phrase.encode(),
                        left,
                        right,
                    )
                )
        n_words = sum(
            count for phrase, count in lang_counts.items() if " " not in phrase
        )
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -count, left, right, n_words, -score


@pytest.mark.parametrize("session, top", [("spark", 10_000), ("strained_spark", 3)])
def test_top_phrases_match_brute_force(request, rows, session, top):
    docs = with_conflicting_columns(
        request.getfixturevalue(session).createDataFrame(rows, SCHEMA),
        "count",
        "block",
        "n",
    )
    top_phrases_df = mine_collocations(docs, min_count=4, top=top)
    assert to_multiset(top_phrases_df.select(*COLUMNS).collect()) == to_multiset(
        brute_force_collocations(rows, 4, top)
    )


def test_counts_are_exact_with_fingerprint_collisions_and_block_splits(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "BLOCK_WORDS", 97)
    phrases, _ = count_frequent_phrases(
        spark.createDataFrame(rows, SCHEMA),
        max_words=4,
        min_count=4,
        fingerprint_bits=5,
    )
    assert to_multiset(phrases.collect()) == to_multiset(
        (*key, count) for key, count in count_ngrams(rows).items() if count >= 4
    )


def test_frequency_filter_returns_all_pointers_for_frequent_fingerprint_across_batches(
    monkeypatch,
):
    monkeypatch.setattr(phrase_counts, "RANGE_WORDS", 0)
    block_entries = [
        np.array([(7, (block, 1)), (100 + block, (0, 2))], phrase_counts._ENTRY_DTYPE)
        for block in range(5)
    ]
    batches = (
        pa.record_batch({"block": [block], "entries": [entries.tobytes()]})
        for block, entries in enumerate(block_entries)
    )
    output_blocks = [
        batch["block"].to_pylist()
        for batch in phrase_counts._make_frequency_filter(min_count=3)(batches)
    ]
    assert output_blocks == [[], [], [0, 1, 2], [3], [4]]


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(spark):
    unit = 10**18
    counts = {
        "a": 9 * unit,
        "b": 9 * unit,
        "c": 8 * unit + 1,
        "a b": 6 * unit,
        "b c": 5 * unit,
        "a b c": 4 * unit,
    }
    phrases = spark.createDataFrame(
        [("en", *row) for row in counts.items()],
        "lang STRING, phrase STRING, count LONG",
    )
    assert to_multiset(
        score_phrases(phrases, nested_percent=80).collect()
    ) == to_multiset(
        [
            ("en", "a b", 6 * unit, 9 * unit, 9 * unit, 666_666),
            ("en", "a b c", 4 * unit, 9 * unit, 5 * unit, 571_428),
        ]
    )


@pytest.mark.parametrize("wordless", [[], [(None, None), ("en", "?!")]])
def test_input_without_words_returns_no_phrases(spark, wordless):
    assert (
        mine_collocations(spark.createDataFrame(wordless, SCHEMA), top=5).collect()
        == []
    )
