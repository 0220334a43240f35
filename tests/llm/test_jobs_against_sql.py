"""Compare corpus jobs with DuckDB on the provided tables plus synthetic duplicates, near-duplicates and edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from priceband.llm import jobs, jobs_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import INF, NAN, assert_same_rows, read_arrow


def odd_texts(texts: list[str]) -> list[str | None]:
    shifted_texts = [f"first {text[len(text) // 3 :]}" for text in texts[:10]]
    return (
        [text for _, text in EDGE_CASE_DOCUMENTS]
        + texts[:3] * 30
        + shifted_texts
        + ["again " * 9000]
    )


def odd_vectors(vectors: list[list[float]]) -> list[list[float] | None]:
    chain = [[x + step / 4 * y for x, y in zip(*vectors[:2])] for step in range(9)]
    invalid_vectors = [[value, *vectors[0][1:]] for value in (None, NAN, INF)]
    return (
        [None, [], [0.0] * len(vectors[0]), vectors[0][:5], *invalid_vectors] * 2
        + chain
        + vectors[2:4] * 20
    )


@pytest.mark.parametrize(
    "job, sql, name, column, added",
    [
        (
            jobs.substring_dedup,
            jobs_sql.SUBSTRING_DEDUP,
            "documents",
            "text",
            odd_texts,
        ),
        (
            jobs.embedding_near_dedup,
            jobs_sql.EMBEDDING_NEAR_DEDUP,
            "embeddings",
            "embedding",
            odd_vectors,
        ),
        (jobs.archive_pages, jobs_sql.ARCHIVE_PAGES, "pages", "html", odd_texts),
    ],
    ids=["substrings", "embeddings", "archives"],
)
def test_job_matches_reference_sql(
    spark, small_dir, tmp_path, job, sql, name, column, added
):
    base_table = read_arrow(small_dir, name)
    extra_values = added(base_table[column].to_pylist())
    extra_rows = [
        {base_table.column_names[0]: row_id, column: value}
        for row_id, value in enumerate(extra_values, 10**9)
    ]
    table = pa.concat_tables(
        [base_table, pa.Table.from_pylist(extra_rows, base_table.schema)]
    )
    pq.write_table(table, tmp_path / f"{name}.parquet")
    with duckdb.connect() as connection:
        expected = connection.register(name, table).sql(sql).to_arrow_table()
    assert_same_rows(job(spark, str(tmp_path)), expected)
