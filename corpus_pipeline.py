"""Pipeline that converts raw documents into token files for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the
input table directory. Every stage except the last returns only the columns of `documents`.
Texts are evaluated and stored without truncation, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.jaccard_join import drop_near_duplicates
from wakeline.llm.language import filter_by_language, train_profiles
from wakeline.llm.mixing import STORED_ORDER, mix_sources, with_stored_order
from wakeline.llm.queries import load, round_trip_token_store
from wakeline.llm.resources import run_in_steps
from wakeline.plans.scratch import release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents that contain no letters or match none of `languages` (default: all language labels).

    Filtering uses only the text, so a null or incorrect `lang` value passes through unchanged.
    """
    return filter_by_language(
        docs.select(*COLUMNS), train_profiles(docs), languages=languages
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Rows with no words or a null ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs.select(*COLUMNS), load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share is proportional to the square root of its size in bytes.

    Null counts as its own source. Upsampled documents keep their original ID.
    """
    return mix_sources(docs.select(*COLUMNS), exponent=0.5).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token IDs in the mix's shuffled order and return its offset, length and checksum.

    The order is read from the mix's files to avoid a second shuffle. Null or empty text yields only the end token.
    """
    return round_trip_token_store(with_stored_order(docs), list(STORED_ORDER))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, optionally filtering to `languages`.

    Each stage's output is materialized as Parquet and read by the next stage.
    """
    stage_options = {"language_id": {"languages": languages}}
    docs = load(spark, sf_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = run_in_steps(
            spark, partial(stage, spark, docs, sf_dir, **stage_options.get(name, {}))
        )
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
