"""Every query with reference SQL agrees with DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from marginbook import jobs
from marginbook.oracle import oracle_queries
from tests.oracle_compare import compare

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    compare(getattr(jobs, name)(spark, folder), folder, oracle_queries()[name])
