"""Collocation mining: find phrases whose words strongly co-occur, such as idioms, names and boilerplate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.llm.phrase_counts import count_frequent_phrases
from wakeline.llm.resources import run_in_steps
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import broadcast_if_small, materialize

_FAN_IN = 16
"""Number of partial top-k lists for a language that one task merges."""


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int | None = None,
) -> DataFrame:
    """Find phrases of two to `max_words` words that occur in `text` at least `min_count` times per `lang`.

    ASCII letters are lowercased. Texts are split into segments on `.,;:!?` and line breaks, then into words on
    spaces and tabs. Phrases never span segments, and overlapping occurrences all count.

    Returns `lang`, `phrase`, its `count`, the language's total `n_words`, and a `score`: the minimum Dice coefficient
    over all two-way splits of the phrase, in millionths, rounded down. Ties go to the first split, and `left_count`
    and `right_count` are the counts of its parts. A phrase is excluded if a longer phrase containing it accounts for
    at least `nested_percent` of its occurrences. If `top` is set, keeps that many phrases per language and adds a
    `rank`, ordered by score and count descending, then by phrase bytes. All counts and sums are exact.

    A null `lang` is treated as `und`, null or empty text has no words, and empty input yields no phrases. Duplicate
    rows are all counted. Very long texts are distributed across tasks after tokenization. No other column is read.
    """

    def build_result() -> DataFrame:
        phrases, totals = count_frequent_phrases(docs, max_words, min_count)
        scored = score_phrases(phrases, nested_percent)
        selected = (
            scored
            if top is None
            else _top_phrases_per_language(materialize(scored), top)
        )
        return selected.join(
            broadcast_if_small(totals.withColumnRenamed("n", "n_words")), "lang"
        )

    return run_in_steps(docs.sparkSession, build_result)


def score_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Score materialized `phrases` and drop nested ones. Requires `lang`, `count` and a row for every subphrase."""
    candidates = phrases.where(col("phrase").contains(" ")).selectExpr(
        "*", "size(split(phrase, ' ')) AS size"
    )
    left_sql = "substring_index(phrase, ' ', cut)"
    right_sql = "substring_index(phrase, ' ', cut - size)"
    parts = candidates.selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "count",
        "cut",
        f"posexplode(array({left_sql}, {right_sql})) AS (side, part)",
    )
    count_lookup = LookupTable(
        phrases.selectExpr("lang", "phrase AS part", "count AS part_count")
    )
    part_counts = count_lookup.join_to(parts, ["lang", "part"], salt_by=["phrase"])

    subphrase_sql = "substring_index(substring_index(phrase, ' ', end), ' ', -length)"
    subphrases = (
        candidates.where("size > 2")
        .selectExpr("*", "explode(sequence(2, size - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, size)) AS end")
        .selectExpr("lang", f"{subphrase_sql} AS phrase", "count AS held")
    )
    phrase_stats = aggregate(
        part_counts.unionByName(subphrases, allowMissingColumns=True),
        ["lang", "phrase"],
        count="max(count)",
        held="max(held)",
        parts="sort_array(collect_list(struct(cut, side, part_count)) FILTER (WHERE cut IS NOT NULL)).part_count",
    )
    non_nested = phrase_stats.where(
        f"held IS NULL OR 100 * {_cast_to_decimal_sql('held')} < {nested_percent} * {_cast_to_decimal_sql('count')}"
    )
    dice_sql = f"2000000 * {_cast_to_decimal_sql('count')} div ({_cast_to_decimal_sql('parts[at]')} + parts[at + 1])"
    split_sql = f"struct({dice_sql} AS score, at, parts[at] AS left_count, parts[at + 1] AS right_count)"
    scored = non_nested.selectExpr(
        "*",
        f"array_min(transform(sequence(0, size(parts) - 2, 2), at -> {split_sql})) AS cut",
    )
    return scored.select(
        "lang", "phrase", "count", "cut.left_count", "cut.right_count", "cut.score"
    )


def _cast_to_decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(20, 0))"


def _top_phrases_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the `top` phrases per language with a tree reduction, which bounds the rows any one task ranks."""
    n_groups = max(math.ceil(scored.count() / top), 2)
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _FAN_IN)
        window_sql = f"PARTITION BY lang, pmod(xxhash64(phrase), {n_groups}) ORDER BY score DESC, count DESC, phrase"
        scored = scored.withColumn(
            "rank", F.expr(f"bigint(row_number() OVER ({window_sql}))")
        ).where(col("rank") <= top)
    return scored
