"""Test belief propagation against exact enumeration, PII patterns against reference regexes, and held-out accuracy.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import personal_tagger, queries, skip_chain
from wakeline.llm.personal_data import find_personal_data, redact, train_tagger
from wakeline.llm.personal_patterns import find_pattern_spans

FIVE_NODE_CHAIN_EDGES = np.arange(4), np.arange(1, 5)

# Handwritten examples that were not used to select features or formats. Braces mark the personal data.
HELD_OUT_TEXTS = [
    "The boiler was inspected on Tuesday. Mrs. {Adeyemi} let us in, and afterwards {Adeyemi} signed the form.",
    "Hi {Soren}, the meeting in Oslo has moved to March. Please bring the Quarterly Report.",
    "Patient: {Ingrid Vasquez}\nDOB: {1971-06-14}\nWard 4 reports that {Vasquez} slept well.",
    "Send the keys to {17 Larkspur Avenue} before 2025-01-31, or phone {415-555-0199}.",
    "Sehr geehrte Frau {Kowalczyk}, Ihr Paket liegt in der {Birken Allee 12} bereit.",
    "Bonjour, je m'appelle {Théodore Marchand} et j'habite au {8 rue Lafayette}.",
    "This chapter was written by {Priya Raman}. Thanks to {Raman} the Linux port now builds.",
    "My SSN is {078-05-1120} and my account number is {40918273}. Invoice 20240117 is still open.",
    "We met {Oluwaseun} at the station, and took the Northern Line to Camden Town.",
    "class HttpClient(BaseClient):\n    TIMEOUT = 3600\n    def fetch(self, url):\n        raise NotImplementedError",
    "Version 3.12.1 of Python was released in December 2023 under the Software Foundation License.",
    "The Danube flows through Vienna, Bratislava and Budapest, and is 2,850 km long.",
]


def enumerate_labellings(emissions, edges, potentials):
    """Return all possible label sequences and their probabilities."""
    labellings = np.array(
        list(itertools.product(range(emissions.shape[1]), repeat=len(emissions)))
    )
    scores = emissions[np.arange(len(emissions)), labellings].sum(axis=1)
    for (src, dst), potential in zip(edges, potentials):
        scores += potential[labellings[:, src], labellings[:, dst]].sum(axis=1)
    return labellings, np.exp(scores) / np.exp(scores).sum()


def reference_pattern_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        return (
            sum(
                sum(map(int, str(d * (1 + i % 2))))
                for i, d in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9).capitalize()}. {generate_text(-doc_id, 20).capitalize()}.",
        )
        for doc_id in range(500)
    ]
    return train_tagger(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


@pytest.mark.parametrize(
    "skips, tolerance",
    [(([], []), 0.005), (([0, 1], [4, 3]), 0.03)],
    ids=["chain", "loops"],
)
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    edges = (
        FIVE_NODE_CHAIN_EDGES,
        tuple(np.array(endpoints, int) for endpoints in skips),
    )
    emissions = rng.normal(size=(5, 3))
    potentials = 0.7 * rng.normal(size=(2, 3, 3))
    labellings, probabilities = enumerate_labellings(emissions, edges, potentials)
    expected = np.einsum("l,ltk->tk", probabilities, np.eye(3)[labellings])
    assert skip_chain.BeliefPropagation(
        emissions, edges, potentials
    ).marginals() == pytest.approx(expected, abs=tolerance)


def test_gradients_match_finite_differences_on_acyclic_graph():
    rng = np.random.default_rng(1)
    chain_edges = (np.array([0, 2, 3]), np.array([1, 3, 4]))
    mentions = skip_chain.MentionGroups(np.array([0, 3]), np.array([0, 2]))
    batch = skip_chain.TrainingBatch(
        rng.integers(4, size=(2, 5)), chain_edges, mentions, rng.integers(3, size=5)
    )
    model = skip_chain.SkipChainCRF(
        0.4 * rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3))
    )
    # Both chains are bounded by the outside label, so transitions to and from it must score zero here.
    model.potentials[skip_chain.CHAIN, 0, :] = model.potentials[
        skip_chain.CHAIN, :, 0
    ] = 0
    edges = chain_edges, mentions.skip_edges()

    def log_likelihood():
        labellings, probabilities = enumerate_labellings(
            model.emissions(batch.features), edges, model.potentials
        )
        return np.log(probabilities[(labellings == batch.labels).all(axis=1)][0])

    for params, gradients in zip(
        (model.weights, model.potentials), skip_chain.compute_gradients(model, batch)
    ):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradients[index], abs=0.01
            )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-( é٣",
                "b.c",
                "@x.y",
                "1",
                "0255",
                "256",
                ".1.2",
                "4242 4242",
                "555-0100",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans(["".join(fragments)]) == [
        reference_pattern_spans("".join(fragments))
    ]


def test_pattern_matching_takes_linear_time_on_long_runs():
    assert find_pattern_spans(["a" * 10**6 + "@ " + "0" * 10**6 + " 1.2.3.4"]) == [
        [("ip", 2_000_003, 2_000_010)]
    ]


def test_precision_and_recall_on_handwritten_texts(tagger):
    texts = [re.sub("[{}]", "", annotated_text) for annotated_text in HELD_OUT_TEXTS]
    predicted = {
        (text_idx, start, end)
        for text_idx, spans in enumerate(tagger.spans(texts))
        for _, start, end in spans
    }
    expected = {
        (text_idx, match.start() - 2 * span_idx, match.end() - 2 * span_idx - 2)
        for text_idx, annotated_text in enumerate(HELD_OUT_TEXTS)
        for span_idx, match in enumerate(re.finditer("{.*?}", annotated_text))
    }
    assert len(predicted & expected) >= 0.8 * len(predicted) and len(
        predicted & expected
    ) >= 0.8 * len(expected)


def test_skip_edges_propagate_labels_to_all_mentions_within_document_only(tagger):
    def extract_names(tagger, *texts):
        return [
            [text[start:end] for _, start, end in spans]
            for text, spans in zip(texts, tagger.spans(texts))
        ]

    without_title = (
        " then Okonkwo left and".join(generate_text(seed, 8000) for seed in range(21))
        + " with the OKONKWOS"
    )
    with_title = f"{without_title} to see Dr. Okonkwo again"
    assert extract_names(tagger, with_title, without_title) == [
        ["Okonkwo"] * 20 + ["OKONKWOS", "Okonkwo"],
        [],
    ]

    chain_only = tagger.model.potentials * np.array([1, 0], np.float32)[:, None, None]
    assert extract_names(
        replace(tagger, model=replace(tagger.model, potentials=chain_only)), with_title
    ) == [["Okonkwo"]]


def test_spans_are_independent_of_window_size_and_batching(tagger, monkeypatch):
    batched_spans = tagger.spans(HELD_OUT_TEXTS)
    monkeypatch.setattr(personal_tagger, "WINDOW", 7)
    assert [tagger.spans([text])[0] for text in HELD_OUT_TEXTS] == batched_spans


def test_scans_and_redacts_edge_case_rows(spark, tagger):
    pii_text = (
        "😀 Dear Mr. Abara, pay with 4242 4242 4242 4242 or write to abara@example.com"
    )
    rows = [(1, None), (2, ""), (None, pii_text), (None, pii_text), (3, "\x00 \n")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "personal_data", "draw"
    )
    invalid_utf8_df = spark.sql(
        "SELECT 4L, string(X'C3' || binary(' 10.0.0.1')), '', ''"
    )
    expected_text = "😀 Dear Mr. [person], pay with [card] or write to [email]"
    redacted_df = redact(find_personal_data(docs.union(invalid_utf8_df), tagger))
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        expected_text,
        expected_text,
        "\x00 \n",
        "� [ip]",
    ]
    assert redacted_df.columns == ["doc_id", "text", "draw"]
    assert (
        find_personal_data(
            docs.limit(0), train_tagger(docs.limit(0), n_examples=50)
        ).collect()
        == []
    )


def test_stored_corpus_matches_reference_patterns_with_few_extra_spans(
    spark, stored_dir
):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_scan(spark, stored_dir).collect()
    }
    documents = read_parquet_rows(stored_dir, "documents", "doc_id", "text")
    n_with_extra_spans = 0
    for doc_id, text in documents:
        spans = sorted(reference_pattern_spans(text or ""), key=lambda span: span[1])
        formatted_spans, row = [
            ":".join(map(str, span)) for span in spans
        ], results_by_id[doc_id]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        n_with_extra_spans += row.spans != ",".join(formatted_spans)
    assert (
        len(results_by_id) == len(documents)
        and n_with_extra_spans < len(documents) / 100
    )
