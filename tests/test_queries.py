"""Compare every catalog query with its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

import pytest

from starmart.catalog import all_queries
from tests.comparison import check_query, submit_selected_checks

QUERIES = all_queries()


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir, empty_dir):
    export_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    yield from submit_selected_checks(
        request,
        lambda name, export: check_query(spark, QUERIES[name], export_dirs[export]),
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("export", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(outcomes, name, export):
    outcomes[name, export].result()
