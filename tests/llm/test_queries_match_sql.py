"""Compare the queries that use hashing and pruning against brute-force reference SQL."""

import pytest

from basketloom.llm import queries, queries_sql
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_COMPONENTS,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_corpus_query_matches_sql(spark, medium_shop, query):
    assert_matches_sql(
        query(spark, medium_shop),
        SQL_BY_QUERY[query],
        medium_shop,
        ["documents", "embeddings", "benchmark"],
    )
