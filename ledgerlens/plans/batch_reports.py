"""Run the ten core ledger reports over a folder and write each result.

The folder's three line tables are each parsed once, by ingesting them into
typed tables; every report then reads the typed tables, and each result is
written to its own named output, replacing an earlier run's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import activity, blocks, contracts, forks, gas, wash
from ledgerlens.sources.ingest import ingest
from ledgerlens.sources.landing import BLOCKS, CONTRACTS, TRANSACTIONS, read_lines
from ledgerlens.sources.sinks import write_table

# Output names of the ten reports.
OUTPUT_NAMES = {
    "monthly_transaction_count": "monthly_transaction_count",
    "monthly_average_value": "monthly_average_value",
    "top_contracts_by_value": "top_contracts_by_value",
    "top_miners_by_size": "top_miners_by_size",
    "wash_trading_suspects": "wash_trading_suspects",
    "fork_daily_gas_price": "EffectOnPrice",
    "fork_top_senders": "BeforeFork",
    "fork_top_receivers": "AfterFork",
    "monthly_gas_price": "AverageGas",
    "monthly_contract_complexity": "Complexity",
}


def reference_reports(tx: DataFrame, blk: DataFrame, con: DataFrame) -> dict[str, DataFrame]:
    """The ten reports, keyed by report name, over typed tables."""
    return {
        "monthly_transaction_count": activity.monthly_transaction_count(tx),
        "monthly_average_value": activity.monthly_average_value(tx),
        "top_contracts_by_value": contracts.top_contracts_by_value(tx, con),
        "top_miners_by_size": blocks.top_miners_by_size(blk),
        "wash_trading_suspects": wash.wash_trading_suspects(tx),
        "fork_daily_gas_price": forks.fork_daily_gas_price(tx),
        "fork_top_senders": forks.fork_top_senders(tx),
        "fork_top_receivers": forks.fork_top_receivers(tx),
        "monthly_gas_price": gas.monthly_gas_price(tx),
        "monthly_contract_complexity": gas.monthly_contract_complexity(blk, con),
    }


def run_reference_reports(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest ``folder`` under ``out/tables`` and write the ten reports under ``out/reports``.

    Returns one row per output: ``output, rows``, the rows written.
    """
    tables = os.path.join(out, "tables")
    tx = ingest("transactions", read_lines(spark, folder, TRANSACTIONS), os.path.join(tables, "transactions"), False)
    blk = ingest("blocks", read_lines(spark, folder, BLOCKS), os.path.join(tables, "blocks"), False)
    con = ingest("contracts", read_lines(spark, folder, CONTRACTS), os.path.join(tables, "contracts"), False)
    counts = []
    for name, df in reference_reports(tx, blk, con).items():
        path = os.path.join(out, "reports", OUTPUT_NAMES[name])
        write_table(df, path)
        counts.append((OUTPUT_NAMES[name], spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, schema="output string, rows bigint")
