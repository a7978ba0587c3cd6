"""Tests that corpus queries expressible in SQL match their reference SQL in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows
from tillcast.llm import queries, query_sql

SQL_BY_QUERY = {
    queries.rule_verdicts: query_sql.RULE_VERDICTS_SQL,
    queries.repeated_passage_removal: query_sql.REPEATED_PASSAGE_REMOVAL_SQL,
    queries.frequent_line_removal: query_sql.FREQUENT_LINE_REMOVAL_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path, query
):
    docs = (
        queries.read(spark, sample_dir, "documents")
        .union(create_documents_df(spark, EDGE_CASE_ROWS))
        .toArrow()
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs)
            .sql(SQL_BY_QUERY[query])
            .to_arrow_table()
        )
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), expected)
