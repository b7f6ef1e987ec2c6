"""Test the corpus jobs that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from tests.compare import SPARK_TYPES, collect_tuples
from tillwatch.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.CONTAMINATION,
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_on_sample_data(spark, sample_dir, job):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        conn.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    result_df = job(spark, sample_dir)
    expected = conn.sql(SQL_BY_JOB[job])

    assert result_df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert sorted(collect_tuples(result_df)) == sorted(expected.fetchall())
