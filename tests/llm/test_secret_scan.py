"""Test the conditional random field against brute force, and secret scan accuracy on held-out data.

All credentials in this module are synthetic.
"""

import argparse
import calendar
import hashlib
import inspect
import itertools
import re
import weakref

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import crf, queries, secret_tagger
from wakeline.llm.secret_examples import generate_training_examples
from wakeline.llm.secret_scan import scan_secrets, train_tagger


def score_path(emissions, transitions, tags):
    return (
        emissions[np.arange(len(tags)), tags].sum()
        + transitions[[0, *tags[:-1]], tags].sum()
    )


def reference_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span()) for match in re.finditer("AKIA[A-Z0-9]{16,}", text)
    ]
    spans += [("hex", *match.span()) for match in re.finditer("[0-9a-f]{24,}", text)]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        spark.createDataFrame(
            [(doc_id, generate_text(doc_id, 60) + ".") for doc_id in range(500)],
            DOCUMENTS_SCHEMA,
        )
    )


@pytest.mark.parametrize("length", range(1, 9))
def test_viterbi_matches_exhaustive_search(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    best_path = max(
        map(list, itertools.product(range(3), repeat=length)),
        key=lambda tags: score_path(emissions, transitions, tags),
    )
    assert crf.viterbi(emissions, transitions).tolist() == best_path


def test_blockwise_viterbi_matches_single_pass_score():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5003, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    scores = transitions[0] + emissions[0]
    for emission in emissions[1:]:
        scores = (scores[:, None] + transitions).max(axis=0) + emission
    assert score_path(
        emissions, transitions, crf.viterbi(emissions, transitions)
    ) == pytest.approx(scores.max())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(2, 4, 1))
    tags = rng.integers(3, size=(4, 1))
    model = crf.LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))

    def log_likelihood():
        emissions = model.emissions(features)[:, 0]
        scores = [
            score_path(emissions, model.transitions, list(path))
            for path in itertools.product(range(3), repeat=4)
        ]
        return score_path(
            emissions, model.transitions, tags[:, 0]
        ) - np.logaddexp.reduce(scores)

    baseline = log_likelihood()
    for params, gradients in zip(
        (model.weights, model.transitions), crf.compute_gradients(model, features, tags)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_held_out_precision_and_recall(tagger):
    examples = generate_training_examples(
        [(generate_text(-seed, 25), []) for seed in range(1000, 2000)], 1000, seed=99
    )
    predicted = {
        (text_idx, span)
        for text_idx, spans in enumerate(tagger.spans([text for text, _ in examples]))
        for span in spans
    }
    expected = {
        (text_idx, span)
        for text_idx, (_, spans) in enumerate(examples)
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    secrets = ["ghp_" + "Zq8" * 12, "h7Gk2LmQ9xWv4Tn1"]
    text = f"kalo mine {secrets[0]} suro 10.0.0.17 lone pwd: {secrets[1]}\nvide rolo"
    spans = (
        scan_secrets(spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA), tagger)
        .first()
        .secrets
    )
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("crf", secret) for secret in secrets
    ]


def test_spans_are_independent_of_batching(tagger):
    texts = ["kalo password =", "h7Gk2LmQ9x", "", "token: 9f8e7d6c5b4a3f2e1d0c"]
    assert tagger.spans(texts) == [tagger.spans([text])[0] for text in texts]


def test_spans_are_independent_of_window_size(tagger, monkeypatch):
    text = f"{generate_text(1, 20)}      pwd: Winter2024 {generate_text(2, 5)}\nexport api_key = h7Gk2LmQ9xWv4Tn1"
    expected = tagger.spans([text])
    assert [text[start:end] for start, end in expected[0]] == [
        "Winter2024",
        "h7Gk2LmQ9xWv4Tn1",
    ]
    for window_size in (1, 2, 7, 50):
        monkeypatch.setattr(secret_tagger, "WINDOW", window_size)
        assert tagger.spans([text]) == expected


def test_false_positive_rate_is_low_on_source_code(tagger):
    sources = [inspect.getsource(module) for module in (argparse, calendar, weakref)]
    assert (
        sum(map(len, tagger.spans(sources)))
        <= sum(source.count("\n") for source in sources) / 1000
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    access_key = "AKIA" + "Q7XT" * 4
    texts = [
        None,
        "",
        f"😀é API_KEY' : '{'ab12' * 6}' {access_key} {access_key[:-1]} {'f' * 23}",
        "token=short token=a=secret=longenough ſecret=abcdefgh toKen=abcdefgh passwd\t=abcdefgh",
        "kalo mine " * 250_000 + access_key,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(None, text) for text in texts * 2], DOCUMENTS_SCHEMA),
        "secrets",
        "draw",
    )
    rows = scan_secrets(docs, tagger).select("secrets", "draw").collect()
    assert [
        [tuple(span) for span in row.secrets if span.kind != "crf"] for row in rows
    ] == [reference_pattern_spans(text or "") for text in texts * 2]
    assert (
        rows[-1].secrets[-1] == ("crf", 2_500_000, 2_500_020)
        and rows[-1].draw == "clash"
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert scan_secrets(empty_df, train_tagger(empty_df, n_examples=50)).collect() == []


def test_stored_corpus_matches_reference_patterns(spark, stored_dir):
    texts = dict(read_parquet_rows(stored_dir, "documents", "doc_id", "text"))
    n_agreements = 0
    n_disagreements = 0
    for row in queries.secret_scan(spark, stored_dir).collect():
        spans = reference_pattern_spans(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and not span.startswith("crf")
        ] == formatted_spans
        n_agreements += bool(spans) and "crf" in row.spans
        n_disagreements += bool(spans) != ("crf" in row.spans)
    assert not texts and n_agreements > 10 * n_disagreements
