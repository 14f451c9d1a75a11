"""Small hand-made landed line tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LANDED = dt.datetime(2019, 7, 1, 0, 0, 0)


def line_table(spark: SparkSession, src_file: str, lines: list[str], landed_at: dt.datetime = LANDED) -> DataFrame:
    rows = [(src_file, i + 1, landed_at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schema="src_file string, line_no bigint, landed_at timestamp, line string")


# A golden ledger made up for the tests.  Timestamps sit on day and month
# boundaries around the October 2017 fork; unread positions hold ``x``.
GOLDEN_TX = [
    "block_number,from_address,to_address,value,gas,gas_price,block_timestamp",
    "x,0xa,0xc1,39644316438351200000,x,10,1506815999",
    "x,0xa,0xc1,99,x,20,1506816000",
    "x,0xa,0xc2,301,x,30,1507939200",
    "x,0xb,0xe,500,x,41,1507939200",
    "x,0xb,null,0,x,50,1508111999",
    "x,0xd,0xc2,700,x,6,1508112000",
    "x,0xe,0xe,60,x,9,1508284799",
    "x,0xd,0xb,1000,x,5,1508284800",
    "x,0xb,0xa,7,x,4,1509494400",
]

GOLDEN_CONTRACTS = [
    "address,is_erc20,is_erc721,block_number,block_timestamp",
    "0xc1,x,x,1,x",
    "0xc2,x,x,2,x",
    "0xc2,x,x,2,x",
    "0xc3,x,x,3,x",
    "0xc4,x,x,99,x",
]

GOLDEN_BLOCKS = [
    "number,hash,miner,difficulty,size,gas_limit,gas_used,timestamp,transaction_count",
    "1,x,0xf1,100,500,x,5,1506815999,x",
    "2,x,0xf2,200,700,x,10,1506816000,x",
    "3,x,0xf1,301,300,x,21,1507939200,x",
    "4,x,0xf3,400,0,x,30,1508111999,x",
]
