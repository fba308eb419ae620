"""Helpers for testing with small synthetic corpora."""

import random
from collections import Counter

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "su", "tä", "ro", "vi", "de", "pu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def read_parquet_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal and output columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def to_multiset(rows):
    return Counter(map(tuple, rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(node in get_physical_plan(df) for node in ("Python", "Arrow", "Pandas"))
