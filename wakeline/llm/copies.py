"""Exact deduplication that reduces each duplicate to one small row, keeping heavily duplicated texts cheap."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize, materialize_and_check_size

DIGEST_SQL = "unhex(sha2(text, 256))"
VARIANT_SQL = "xxhash64(text)"
"""Distinguishes rows with the same `doc_id` but different text."""


class ExactDuplicates(NamedTuple):
    """Documents split into the first occurrence of each text and its duplicates."""

    digests: DataFrame
    """`doc_id` and `digest` of every row."""
    later: DataFrame
    """`doc_id`, `variant` and `digest` of rows whose text also occurs under a lower id. `first_id` is the lowest."""
    first: DataFrame
    """Distinct `doc_id`, `variant` and `text` of all other rows."""
    total_bytes: int
    """Total size of all texts in bytes."""


def select_text_variants(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and `variant`, replacing null text with an empty string."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return texts.selectExpr("*", f"{VARIANT_SQL} AS variant")


def find_exact_duplicates(docs: DataFrame) -> ExactDuplicates:
    """Find duplicate texts by SHA-256. Only digests are grouped, with partial aggregation before the shuffle."""
    texts = select_text_variants(docs)
    digests = materialize(
        texts.selectExpr(
            "doc_id",
            "variant",
            f"{DIGEST_SQL} AS digest",
            "octet_length(text) AS n_bytes",
        )
    )
    groups = aggregate(digests, ["digest"], first_id="min(doc_id)", n_rows="count(*)")
    group_members = LookupTable(groups.where("n_rows > 1").drop("n_rows")).join_to(
        digests, ["digest"], salt_by=["doc_id"]
    )
    row_counts = aggregate(
        group_members, ["doc_id", "variant", "digest", "first_id"], n_rows="count(*)"
    )
    is_later_copy = expr("coalesce(doc_id > first_id, false)")
    duplicates, can_broadcast = materialize_and_check_size(
        row_counts.where(is_later_copy | (col("n_rows") > 1)).drop("n_rows")
    )

    def join_texts(keys_df: DataFrame, how: str) -> DataFrame:
        keys = keys_df.selectExpr("doc_id AS listed_id", "variant AS listed_variant")
        join_condition = expr("doc_id <=> listed_id AND variant = listed_variant")
        return texts.join(
            broadcast(keys) if can_broadcast else keys, join_condition, how
        )

    first = join_texts(duplicates, "left_anti")
    repeated_first = duplicates.where(~is_later_copy)
    return ExactDuplicates(
        digests=digests.select("doc_id", "digest"),
        later=duplicates.where(is_later_copy),
        first=(
            first
            if repeated_first.isEmpty()
            else first.union(join_texts(repeated_first, "left_semi").distinct())
        ),
        total_bytes=digests.selectExpr("coalesce(sum(n_bytes), 0)").first()[0],
    )
