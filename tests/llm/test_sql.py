"""Test corpus queries against their SQL equivalents in DuckDB, where one exists."""

import duckdb
import pytest

from tests.llm.corpora import to_multiset
from wakeline.llm import queries, sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.suffix_array_dedup, sql.REMOVED_REPEATS),
        (queries.jaccard_groups, sql.JACCARD_GROUPS),
        (queries.phrase_collocations, sql.TOP_COLLOCATIONS),
    ],
    ids=["repeats", "groups", "collocations"],
)
def test_query_matches_reference_sql(spark, stored_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{stored_dir}/documents.parquet'"
        )
        expected = connection.sql(statement)
        result = query(spark, stored_dir)
        assert result.columns == expected.columns
        assert to_multiset(result.collect()) == to_multiset(expected.fetchall())
