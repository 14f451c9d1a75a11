"""Physical plans: no Python evaluation, and the landing filter stays at the scan."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.sources.landing import read_lines
from ledgerlens.sources.parse import parse_transactions

REPORTS = [
    "monthly_transaction_count",
    "monthly_average_value",
    "top_contracts_by_value",
    "top_miners_by_size",
    "wash_trading_suspects",
    "fork_daily_gas_price",
    "fork_top_senders",
    "fork_top_receivers",
    "monthly_gas_price",
    "monthly_contract_complexity",
    "address_activity_sessions",
    "gas_price_daily_percentiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


def test_landing_filter_never_shuffles_lines(spark, sf001):
    plan = _plan(parse_transactions(read_lines(spark, sf001, "tx_lines")))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
