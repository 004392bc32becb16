"""Check that jobs expressible in SQL return the same results as their reference queries."""

import math

import duckdb
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import edge_case_documents, drop_null_ids
from tidemart.llm.queries import (
    get_reference_sql,
    embedding_near_duplicates,
    line_dedup,
    read_input,
    substring_dedup,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    docs = list(dict(drop_null_ids(edge_case_documents())).items())
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    unit_vectors = [[math.cos(step / 10), math.sin(step / 10)] for step in range(20)]
    vectors = [
        *unit_vectors,
        *unit_vectors[:4],
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (vec_id, vector, [1, 1, 2, None][vec_id % 4])
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(f"{input_dir}/embeddings.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    "job", [substring_dedup, line_dedup, embedding_near_duplicates]
)
@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_job_matches_reference_sql(
    spark, sample_dir, odd_dir, side_by_side, request, dataset, job
):
    def check(dataset, job):
        input_dir = sample_dir if dataset == "sample" else odd_dir
        with duckdb.connect() as connection:
            for table in ("documents", "embeddings"):
                connection.register(
                    table, read_input(spark, input_dir, table).toArrow()
                )
            expected = connection.sql(get_reference_sql(job))
            actual_df = job(spark, input_dir)
            assert actual_df.columns == expected.columns
            assert_rows_equal(actual_df, expected.fetchall())

    side_by_side(request, check)
