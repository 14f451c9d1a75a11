"""One function per report, taking ``(spark, folder)``.

``folder`` holds the landed line tables ``tx_lines.parquet``,
``block_lines.parquet`` and ``contract_lines.parquet``.  Each function
returns a lazy DataFrame; writing jobs (ingest, exports and incremental
processing) also write their outputs under the session's shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import activity, batch_reports, behavior, cycles, enriched, groups, lots, network
from ledgerlens.plans import blocks as blockplans
from ledgerlens.plans import contracts as contractplans
from ledgerlens.plans import forks, gas, quality, reports, wash
from ledgerlens.session import work_dir
from ledgerlens.sources import typed_store
from ledgerlens.sources.ingest import ingest
from ledgerlens.sources.landing import BLOCKS, CONTRACTS, TRANSACTIONS, read_lines
from ledgerlens.sources.sinks import write_lines, write_table
from ledgerlens.sources.tables import LedgerFolder
from ledgerlens.streaming import incremental


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerFolder(spark, folder).transactions


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerFolder(spark, folder).blocks


def _contracts(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerFolder(spark, folder).contracts


def _dated_tx(spark: SparkSession, folder: str) -> DataFrame:
    """The typed transaction table, brought up to date first; reports on a few months read only those."""
    store = _output_dir(spark, "typed_transactions", folder)
    typed_store.refresh(read_lines(spark, folder, TRANSACTIONS), store)
    return typed_store.read_transactions(spark, store)


# Parsing -------------------------------------------------------------------

def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows of the current transaction files."""
    return _tx(spark, folder)


def parse_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed block rows of the current block files."""
    return _blocks(spark, folder)


def parse_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contract rows of the current contract files."""
    return _contracts(spark, folder)


# Activity ------------------------------------------------------------------

def monthly_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per UTC month."""
    return activity.monthly_transaction_count(_tx(spark, folder))


def monthly_average_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean transaction value per UTC month."""
    return activity.monthly_average_value(_tx(spark, folder))


def monthly_value_total(spark: SparkSession, folder: str) -> DataFrame:
    """Exact value total and counts per UTC month."""
    return activity.monthly_value_total(_tx(spark, folder))


def daily_transaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, value total and means per UTC day."""
    return activity.daily_transaction_stats(_tx(spark, folder))


def monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct senders, receivers and active addresses per UTC month."""
    return activity.monthly_active_addresses(_tx(spark, folder))


def approx_monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active addresses per UTC month."""
    return activity.approx_monthly_active_addresses(_tx(spark, folder))


def new_addresses_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses by the UTC month of their first appearance."""
    return activity.new_addresses_monthly(_tx(spark, folder))


def address_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last activity and transaction counts per address."""
    return activity.address_first_last_seen(_tx(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month change of the monthly transaction count and its peak."""
    return activity.monthly_trend(activity.monthly_transaction_count(_tx(spark, folder)))


def value_magnitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers per UTC month and number of digits of the amount."""
    return activity.value_magnitude_histogram(_tx(spark, folder))


def large_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of at least 10^22 wei."""
    return activity.large_transfers(_tx(spark, folder))


def top_senders_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten senders of the most value."""
    return activity.top_senders_by_value(_tx(spark, folder))


def top_address_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sender-recipient pairs with most transfers."""
    return activity.top_address_pairs(_tx(spark, folder))


def address_counterparty_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counterparties sent to and received from, per address."""
    return activity.address_counterparty_degree(_tx(spark, folder))


def transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of transaction rows."""
    return activity.transaction_sample(_tx(spark, folder))


# Contracts and miners ------------------------------------------------------

def top_contracts_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contract rows whose address received the most value."""
    f = LedgerFolder(spark, folder)
    return contractplans.top_contracts_by_value(f.transactions, f.contracts)


def top_contracts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contracts that received the most value, each listed once."""
    f = LedgerFolder(spark, folder)
    return contractplans.top_contracts_distinct(f.transactions, f.contracts)


def top_contracts_by_tx_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contracts that received the most transactions."""
    f = LedgerFolder(spark, folder)
    return contractplans.top_contracts_by_tx_count(f.transactions, f.contracts)


def contracts_created_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts created per UTC month of their creating block."""
    f = LedgerFolder(spark, folder)
    return contractplans.contracts_created_monthly(f.contracts, f.blocks)


def contract_tx_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of transactions sent to known contracts."""
    f = LedgerFolder(spark, folder)
    return contractplans.contract_tx_share_monthly(f.transactions, f.contracts)


def contracts_without_block(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts whose creating block is missing from the block export."""
    f = LedgerFolder(spark, folder)
    return contractplans.contracts_without_block(f.contracts, f.blocks)


def top_miners_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """The ten miners whose blocks add up to the most bytes."""
    return blockplans.top_miners_by_size(_blocks(spark, folder))


def top_miners_by_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten miners with the most distinct blocks."""
    return blockplans.top_miners_by_blocks(_blocks(spark, folder))


def miner_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks per miner per UTC month and the miner's share."""
    return blockplans.miner_monthly_share(_blocks(spark, folder))


def block_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seconds per block by month."""
    return blockplans.block_interval_stats(_blocks(spark, folder))


def block_time_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks timed earlier than the preceding block present."""
    return blockplans.block_time_order_violations(_blocks(spark, folder))


def monthly_block_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean difficulty and size over distinct blocks."""
    return blockplans.monthly_block_difficulty(_blocks(spark, folder))


# Wash trading ---------------------------------------------------------------

def transfer_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound and outbound legs of every real transfer."""
    from ledgerlens.operators.legs import transfer_legs as legs

    return legs(_tx(spark, folder))


def address_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value received and sent per address."""
    return wash.address_flows(_tx(spark, folder))


def round_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Completed in-and-out pairings per address."""
    return wash.round_trip_counts(_tx(spark, folder))


def wash_trading_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest wash-trading suspects."""
    return wash.wash_trading_suspects(_tx(spark, folder))


def wash_trading_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Wash-trading suspects within each UTC year."""
    return wash.wash_trading_by_period(_tx(spark, folder))


def self_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of each address to itself."""
    return wash.self_transfers(_tx(spark, folder))


def transfer_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of which a similar value is back at the sender within a day, over one or two others."""
    return cycles.transfer_cycles(_tx(spark, folder))


def transfer_lots(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier receipts that every sent transfer draws on, first in first out."""
    return lots.transfer_lots(_tx(spark, folder))


def closed_transfer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose members pass value round within a day and end about where they began."""
    return groups.closed_transfer_groups(_tx(spark, folder))


# Fork ---------------------------------------------------------------------

def fork_daily_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas price per day of the fork month."""
    return forks.fork_daily_gas_price(_dated_tx(spark, folder))


def fork_top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Top senders by mean value over the fork month."""
    return forks.fork_top_senders(_dated_tx(spark, folder))


def fork_top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Top recipients by mean value over the fork month."""
    return forks.fork_top_receivers(_dated_tx(spark, folder))


def fork_top_senders_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Top senders by mean value in the two days before the fork, also written as text lines ``address,mean``."""
    ranked = forks.fork_top_senders(_dated_tx(spark, folder), days=2)
    return write_lines(ranked, _output_dir(spark, "fork_top_senders_2d", folder), "rank", reports.ranked_mean_line())


def fork_top_receivers_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Top recipients by mean value in the two days from the fork, also written as text lines ``address,mean``."""
    ranked = forks.fork_top_receivers(_dated_tx(spark, folder), days=2)
    return write_lines(ranked, _output_dir(spark, "fork_top_receivers_2d", folder), "rank", reports.ranked_mean_line())


def fork_gas_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas price before and after the fork day."""
    return forks.fork_gas_impact(_dated_tx(spark, folder))


# Gas ----------------------------------------------------------------------

def monthly_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas price per UTC month, ascending."""
    return gas.monthly_gas_price(_tx(spark, folder))


def monthly_contract_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Floored mean difficulty and gas used of contract-creating blocks per month."""
    f = LedgerFolder(spark, folder)
    return gas.monthly_contract_complexity(f.blocks, f.contracts)


def gas_price_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gas price per calendar month, all years pooled."""
    return gas.gas_price_seasonality(_tx(spark, folder))


def complexity_gas_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly correlation of monthly difficulty and gas used."""
    f = LedgerFolder(spark, folder)
    return gas.complexity_gas_correlation(gas.monthly_contract_complexity(f.blocks, f.contracts))


def gas_price_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of the monthly mean gas price."""
    return gas.gas_price_trend_fit(gas.monthly_gas_price(_tx(spark, folder)))


def gas_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month forecast of the monthly mean gas price."""
    return gas.gas_price_forecast(gas.monthly_gas_price(_tx(spark, folder)))


def gas_price_daily_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily median and 90th percentile of gas price."""
    return gas.gas_price_daily_percentiles(_tx(spark, folder))


def approx_gas_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate monthly gas price quantiles."""
    return gas.approx_gas_price_quantiles(_tx(spark, folder))


def gas_price_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean gas price."""
    return gas.gas_price_moving_average(_tx(spark, folder))


def monthly_gas_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean gas limit and utilisation."""
    return gas.monthly_gas_limit(_blocks(spark, folder))


# Data quality ---------------------------------------------------------------

_SOURCE_TABLES = {"transactions": TRANSACTIONS, "blocks": BLOCKS, "contracts": CONTRACTS}


def _current_by_source(f: LedgerFolder) -> dict[str, DataFrame]:
    return {source: f.current(table) for source, table in _SOURCE_TABLES.items()}


def line_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per source and field count."""
    return quality.line_width_profile(_current_by_source(LedgerFolder(spark, folder)))


def rejected_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected and nulled lines per source and reason."""
    return quality.rejected_lines_report(_current_by_source(LedgerFolder(spark, folder)))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than once."""
    f = LedgerFolder(spark, folder)
    everything = f.lines(TRANSACTIONS).unionByName(f.lines(BLOCKS)).unionByName(f.lines(CONTRACTS))
    return quality.redelivered_files(everything)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction and block files that landed more than a week after their newest block."""
    f = LedgerFolder(spark, folder)
    latest = {"transactions": f.latest(TRANSACTIONS), "blocks": f.latest(BLOCKS)}
    typed = {
        "transactions": f.transactions.select("src_file", F.col("block_timestamp").alias("_t")),
        "blocks": f.blocks.select("src_file", F.col("timestamp").alias("_t")),
    }
    return quality.late_files(latest, typed)


def duplicate_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction line texts that occur more than once."""
    return quality.duplicate_transaction_lines(LedgerFolder(spark, folder).current(TRANSACTIONS))


def address_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses written in more than one letter case."""
    return quality.address_case_conflicts(_tx(spark, folder))


def timestamp_block_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose timestamp disagrees with their block's."""
    f = LedgerFolder(spark, folder)
    return quality.timestamp_block_mismatch(f.transactions, f.blocks)


def transactions_without_block(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions pointing at a missing block."""
    f = LedgerFolder(spark, folder)
    return quality.transactions_without_block(f.transactions, f.blocks)


def block_tx_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose stated transaction count differs from the rows found."""
    f = LedgerFolder(spark, folder)
    return quality.block_tx_count_reconciliation(f.transactions, f.blocks)


def monthly_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How late and re-delivered files changed each month's transaction count."""
    return activity.monthly_count_revisions(read_lines(spark, folder, TRANSACTIONS))


# Text reports ---------------------------------------------------------------

def date_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report date labels of every day with transactions."""
    return reports.date_labels(_tx(spark, folder))


def miner_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The top-miner report as text lines, also written as a text folder in rank order."""
    lines = reports.miner_report_lines(blockplans.top_miners_by_size(_blocks(spark, folder)))
    return write_lines(lines, _output_dir(spark, "miner_report_lines", folder), "rank")


def contract_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The top-contract report as text lines, also written as a text folder in rank order."""
    f = LedgerFolder(spark, folder)
    lines = reports.contract_report_lines(contractplans.top_contracts_by_value(f.transactions, f.contracts))
    return write_lines(lines, _output_dir(spark, "contract_report_lines", folder), "rank")


def wash_suspect_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The wash-trading suspect list as text lines, also written as a text folder in rank order."""
    lines = reports.wash_suspect_report_lines(wash.wash_trading_suspects(_tx(spark, folder)))
    return write_lines(lines, _output_dir(spark, "wash_suspect_report_lines", folder), "rank")


def key_value_export(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly count as key-value text lines, also written as a text folder in month order."""
    lines = reports.key_value_export(activity.monthly_transaction_count(_tx(spark, folder)))
    return write_lines(lines, _output_dir(spark, "key_value_export", folder), "month")


# Behaviour and graph ---------------------------------------------------------

def address_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sender activity split into sessions at idle gaps longer than a day."""
    return behavior.address_activity_sessions(_tx(spark, folder))


def heavy_hitter_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients of at least one percent of all transactions."""
    return behavior.heavy_hitter_receivers(_tx(spark, folder))


def address_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of addresses in the transfer graph."""
    return network.address_pagerank(_tx(spark, folder))


def address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of the undirected transfer graph."""
    return network.address_components(_tx(spark, folder))


# Writing jobs -----------------------------------------------------------------

def _folder_key(folder: str) -> str:
    """A folder name for the outputs and state that belong to one input folder: its last part and a hash of all of it."""
    name = re.sub(r"[^A-Za-z0-9.-]+", "_", folder.rstrip("/").rpartition("/")[2])
    return f"{name}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _output_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` writes for input ``folder``: under the shared checkpoint folder."""
    return work_dir(spark, job, _folder_key(folder))


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed, month-partitioned transaction table and its quarantine; return the table."""
    out = _output_dir(spark, "ingest_transactions", folder)
    return ingest("transactions", read_lines(spark, folder, TRANSACTIONS), out)


def ingest_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed, month-partitioned block table and its quarantine; return the table."""
    out = _output_dir(spark, "ingest_blocks", folder)
    return ingest("blocks", read_lines(spark, folder, BLOCKS), out)


def ingest_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed contract table and its quarantine; return the table."""
    out = _output_dir(spark, "ingest_contracts", folder)
    return ingest("contracts", read_lines(spark, folder, CONTRACTS), out)


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide transaction table with block and contract details; return it."""
    f = LedgerFolder(spark, folder)
    wide = enriched.enriched_transactions(f.transactions, f.blocks, f.contracts)
    out = _output_dir(spark, "enriched_transactions", folder)
    write_table(wide, out)
    return spark.read.schema(wide.schema).parquet(out)


def run_reference_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ten core reports; return each output's name and row count."""
    out = _output_dir(spark, "run_reference_reports", folder)
    return batch_reports.run_reference_reports(spark, folder, out)


def incremental_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest transaction landings in landing order, resuming where the last run stopped."""
    state = _output_dir(spark, "incremental_ingest_transactions", folder)
    table, _ = incremental.incremental_ingest_transactions(spark, read_lines(spark, folder, TRANSACTIONS), state)
    return table


def stream_monthly_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly transaction counts kept current from the landing stream."""
    state = _output_dir(spark, "stream_monthly_transaction_count", folder)
    return incremental.stream_monthly_transaction_count(spark, read_lines(spark, folder, TRANSACTIONS), state)


def stream_hourly_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly transaction counts and value totals from the landing stream."""
    state = _output_dir(spark, "stream_hourly_transaction_count", folder)
    return incremental.stream_hourly_transaction_count(spark, read_lines(spark, folder, TRANSACTIONS), state)


def stream_daily_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean gas price from the landing stream."""
    state = _output_dir(spark, "stream_daily_gas_price", folder)
    return incremental.stream_daily_gas_price(spark, read_lines(spark, folder, TRANSACTIONS), state)


def stream_address_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address flows kept current from the landing stream."""
    state = _output_dir(spark, "stream_address_flows", folder)
    return incremental.stream_address_flows(spark, read_lines(spark, folder, TRANSACTIONS), state)


def contract_registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The contract registry, upserted from contract landings."""
    state = _output_dir(spark, "contract_registry_merge", folder)
    return incremental.contract_registry_merge(spark, read_lines(spark, folder, CONTRACTS), state)


def address_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses clustered by activity profile."""
    f = LedgerFolder(spark, folder)
    return behavior.address_behavior_clusters(f.transactions, f.contracts)
