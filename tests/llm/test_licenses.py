"""Tests for license scanning: names against a reference search, notices against hand-written cases."""

import math
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    replace_random_words,
    get_physical_plan,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import queries
from wakeline.llm.license_templates import TEMPLATES, Template
from wakeline.llm.licenses import scan_licenses

LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def reference_license_search(doc_id, text):
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in LICENSE_NAMES.items()
        if tuple(words[i : i + len(name)]) == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def get_notice_scores(spark, *texts, **options):
    rows = (
        scan_licenses(
            spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA), **options
        )
        .orderBy("doc_id")
        .collect()
    )
    return [
        dict(
            sorted(
                (notice.label, notice.score)
                for notice in row.notices
                if not notice.is_name
            )
        )
        for row in rows
    ]


def test_each_template_matches_only_its_own_text(spark):
    notice_templates = [template for template in TEMPLATES if template.key_phrases]
    texts = [
        f"{generate_text(1, 30)}\n// {template.text}\n{generate_text(2, 30)}"
        for template in notice_templates
    ]
    assert get_notice_scores(spark, *texts) == [
        {template.label: 1.0} for template in notice_templates
    ]


def test_reworded_notice_requires_key_phrases_and_word_proximity(spark):
    reworded = (
        "Permission is hereby granted, free of cost, to any human obtaining a copy of this program and "
        "associated documentation files (the Program), to deal in the Program without restriction"
    )
    scattered = "permission is hereby granted without restriction " + " x ".join(
        reversed(reworded.split())
    )
    scores = get_notice_scores(
        spark, reworded, reworded.replace("hereby granted", "hereby denied"), scattered
    )
    assert list(scores[0]) == ["mit"] and 0.6 < scores[0]["mit"] < 1
    assert scores[1:] == [{}, {}]


def test_notice_keeps_label_when_missing_words_appear_elsewhere(spark):
    reworded = (
        "Permission is hereby granted, free of cost, to any human getting a copy of this software and "
        "related documentation files (the Software), to deal in the Software without restriction"
    )
    unrelated = "the person in charge is obtaining associated goods"
    spdx_line = "// SPDX-License-Identifier: GPL-2.0-only"
    scores = get_notice_scores(
        spark,
        reworded,
        unrelated,
        f"{unrelated} {generate_text(1, 30)} {reworded}",
        spdx_line,
    )
    assert list(map(list, scores)) == [["mit"], [], ["mit"], ["gpl-2.0"]]


def test_labels_and_scores_match_brute_force(spark):
    notice_templates = [template for template in TEMPLATES if template.key_phrases]
    perturbed_notices = [
        replace_random_words(
            template.text, seed, len(template.text.split()) * seed // 8
        )
        for template in notice_templates
        for seed in (1, 2, 3)
    ]
    texts = [
        f"{generate_text(i, 12)} {text} {generate_text(-i, 12)}"
        for i, text in enumerate(perturbed_notices)
    ]
    tokenized_docs = [re.findall(r"\w+", text.lower()) for text in texts]
    doc_frequencies = Counter(
        word for doc_words in tokenized_docs for word in set(doc_words)
    )

    def score_windows(words):
        for template in notice_templates:
            template_words = re.findall(r"\w+", template.text.lower())
            idf = {
                word: 1
                + math.log((1 + len(tokenized_docs)) / (1 + doc_frequencies[word]))
                for word in template_words
            }
            phrases = [
                " ".join(re.findall(r"\w+", phrase.lower()))
                for phrase in template.key_phrases
            ]
            for window in (
                words[max(start - 4, 0) : start + len(template_words) + 4]
                for start in range(len(words))
            ):
                if all(f" {phrase} " in f" {' '.join(window)} " for phrase in phrases):
                    yield round(
                        sum(idf[word] for word in idf if word in window)
                        / sum(idf.values()),
                        6,
                    ), template.label

    expected = [
        {label: score for score, label in sorted(score_windows(words)) if score >= 0.6}
        for words in tokenized_docs
    ]
    assert get_notice_scores(spark, *texts) == expected and {} in expected


def test_supports_custom_templates(spark):
    templates = [
        Template("house", "Use it freely but feed the zebra", ("feed the zebra",))
    ]
    assert get_notice_scores(
        spark, "USE IT FREELY, but feed the zebra!", "MIT License", templates=templates
    ) == [{"house": 1}, {}]
    with pytest.raises(ValueError):
        get_notice_scores(spark, "text", templates=[Template("blank", "...")])


def test_handles_edge_cases_with_conflicting_columns(spark, tmp_path):
    texts = [
        None,
        "",
        "license",
        "public license",
        "MIT-License, mit\nlicense; apache_license General  Public LICENSE mit",
        "submit license mit licensed MİT license mit license émit license general public",
        "mit license " * 20_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "words",
        "notices",
        "doc",
        "score",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scanned_rows = queries.license_scan(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in scanned_rows) == to_multiset(
        reference_license_search(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in scanned_rows
    )


def test_empty_input_returns_no_rows_without_shuffle_or_python_udf(spark, output):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(output)
    scanned_df = scan_licenses(spark.read.parquet(output))
    assert scanned_df.collect() == []
    assert "Exchange" not in get_physical_plan(scanned_df) and not uses_python_udf(
        scanned_df
    )


def test_license_scan_matches_reference_on_stored_corpus(spark, stored_dir):
    rows = read_parquet_rows(stored_dir, "documents", "doc_id", "text")
    scanned_rows = queries.license_scan(spark, stored_dir).collect()
    assert to_multiset(row[:6] for row in scanned_rows) == to_multiset(
        reference_license_search(*row) for row in rows
    )
    creative_commons_ids = {
        doc_id for doc_id, text in rows if "Licensed under CC BY-NC 4.0" in text
    }
    assert creative_commons_ids and creative_commons_ids <= {
        row.doc_id for row in scanned_rows if "cc-by-nc-4.0" in row.labels
    }
