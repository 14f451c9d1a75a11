"""Every report with reference SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.plans.reference_sql import REFERENCE_SQL, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {"monthly_gas_price", "monthly_contract_complexity"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    cols, expected = duckdb_rows(sf01, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
