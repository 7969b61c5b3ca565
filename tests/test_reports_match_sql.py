"""Each report entry point returns what its DuckDB SQL states, on landed tables."""

from __future__ import annotations

import pytest

from agrolake.plans import reference_sql, reports
from agrolake.streaming import flows
from tests.compare import assert_same_rows

ENTRY_POINTS = {name: getattr(reports, name, None) or getattr(flows, name)
                for name in reference_sql.REFERENCE_SQL}


@pytest.mark.parametrize("name", sorted(ENTRY_POINTS))
def test_report_matches_sql(spark, sf_mid, name):
    df = ENTRY_POINTS[name](spark, sf_mid)
    assert_same_rows(df, sf_mid, reference_sql.REFERENCE_SQL[name])
