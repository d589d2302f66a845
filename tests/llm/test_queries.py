"""End-to-end tests comparing the corpus queries with their SQL definitions."""

import duckdb
import pytest
from shiftloom.llm import queries
from shiftloom.llm.definitions import load_sql_definition
from shiftloom.llm.tables import store
from tests.llm.support import to_sorted_tuples


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "url_verdicts", "shingle_jaccard_groups"]
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(load_sql_definition(name))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected.fetchall())


def _write_tables(spark, output_dir, docs_df, labels, items):
    tables = {
        "documents": docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
