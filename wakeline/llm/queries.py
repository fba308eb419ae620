"""Predefined jobs that run the corpus operators on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id, embedding),
`pages` (page_id, url, html) and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wakeline.llm import personal_data
from wakeline.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from wakeline.llm.collocations import mine_collocations
from wakeline.llm.decontamination import flag_contaminated
from wakeline.llm.graph_search import find_nearest_neighbours
from wakeline.llm.jaccard_join import find_near_duplicate_groups
from wakeline.llm.language import identify_languages, train_profiles
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.mixing import mix_sources
from wakeline.llm.nn_descent import build_graph
from wakeline.llm.periodic_runs import find_runs
from wakeline.llm.secret_scan import RULES, TAGGER_KIND, scan_secrets, train_tagger
from wakeline.llm.suffix_dedup import remove_duplicate_substrings
from wakeline.llm.token_store import read_documents, write_token_store
from wakeline.llm.tokenizing import Encoder
from wakeline.plans.parallel import repartition_if_small
from wakeline.queries.defaults import resolve_output_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if the scan would not use all cores."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a hash of the remainder."""
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the 25% of documents marked `held_out` for evaluation."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = train_profiles(docs.where("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every embedding whose ID is divisible by 20.

    `path` records whether they came from graph search or from the fallback scan used when measured recall is too low.
    """
    graph = build_graph(load(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(graph, graph.vectors.where("vec_id % 20 = 0"), k=20)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token IDs in `doc_id` order, then read them back and summarize each one."""
    return round_trip_token_store(
        load(spark, data_dir, "documents"), ["doc_id"], output, tokenizer_dir
    )


def round_trip_token_store(
    docs: DataFrame,
    order_by: Sequence[str],
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    encoder = Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        by_word=True,
    )
    path = f"{resolve_output_folder(docs.sparkSession, output)}/tokens"
    write_token_store(docs, path, encoder, END_ID, order_by=order_by)
    stored_docs = read_documents(docs.sparkSession, path)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample into a shuffled corpus of similar size, weighting each source by the square root of its byte count."""
    return mix_sources(load(spark, data_dir, "documents"), exponent=0.5)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash covering only the rule-based matches."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = load(spark, data_dir, "documents")
    rule_matches = f"filter(secrets, s -> s.kind != '{TAGGER_KIND}')"
    return scan_secrets(docs, train_tagger(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({format_spans_sql(rule_matches)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The `base` columns cover only matches on a license name."""

    def format_labels_sql(notices_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({notices_expr}.label)), ',')"

    scanned = scan_licenses(load(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "n_words", "notices", "filter(notices, n -> n.is_name) AS names"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "bigint(array_min(names.start)) AS first_word",
        "bigint(array_max(names.start)) AS last_word",
        f"{format_labels_sql('names')} AS base_labels",
        f"{format_labels_sql('notices')} AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove lines repeated on more than 1% of its host's pages.

    The threshold is low because sites rotate menus, ads and footers, so each appears on only a small share of pages.
    """
    pages = load(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return remove_boilerplate(texts, max_ratio=0.01, min_pages=2)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item (up to two word substitutions) and list the items."""
    flagged = flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_exprs = (
        f"array_join(CAST({kind}_ids AS ARRAY<STRING>), ',') AS {kind}s"
        for kind in ("item", "short_item")
    )
    return flagged.selectExpr("doc_id", "contaminated", "n_equal", *item_exprs)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash covering only the rule-based matches."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = load(spark, data_dir, "documents")
    kinds = personal_data.PATTERN_KINDS
    rule_matches = f"filter(personal_data, s -> s.kind IN {kinds})"
    return personal_data.find_personal_data(
        docs, personal_data.train_tagger(docs)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(personal_data, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(rule_matches)}, 256) AS base_sha256",
        f"{format_spans_sql('personal_data')} AS spans",
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periodic runs of 12 or more words in each document and collapse each run to a single repetition."""
    return find_runs(load(spark, data_dir, "documents"), min_length=12).select(
        "doc_id", "n_words", "runs", "collapsed"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, ranked by association score.

    `a` is the phrase count, `l` and `r` the counts of its parts at the weakest split, `n` the language's word count.
    """
    top_phrases = mine_collocations(
        load(spark, data_dir, "documents"),
        max_words=4,
        min_count=30,
        nested_percent=80,
        top=2000,
    )
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "n_words AS n"
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
