"""Tests that every job with a reference SQL query returns exactly that query's result."""

import pytest

from tests.compare import assert_matches_sql
from tidemart.plans.check_sql import load_check_queries
from tidemart.plans.registry import JOBS


@pytest.mark.parametrize("name", load_check_queries())
@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_job_matches_reference_sql(
    spark, datasets, side_by_side, request, dataset, name
):
    def check_result(dataset, name):
        return assert_matches_sql(
            JOBS[name](spark, datasets[dataset]), name, datasets[dataset]
        )

    assert side_by_side(request, check_result) > 0


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, datasets, side_by_side, request, name):
    assert (
        side_by_side(
            request, lambda name: JOBS[name](spark, datasets["empty"]).collect()
        )
        == []
    )
