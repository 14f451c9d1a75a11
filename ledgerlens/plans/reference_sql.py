"""Reference SQL for the reports, written for DuckDB over the raw line tables.

Each constant is a query body that reads the typed views ``transactions``,
``blocks`` and ``contracts`` (and the raw ``*_lines`` tables where a report
looks at lines).  :func:`reference_sql` prefixes the views, which repeat the
parsing rules in SQL: latest landing per file, split at every comma, strict
ASCII integers after trimming white space, ``null`` recipients and the
epoch range of the years 1 to 9999.  The test suite runs these statements
in DuckDB and compares them with the Spark jobs of the same name.
"""

from __future__ import annotations

# White space trimmed around cells: space, tab, line feed, carriage return,
# form feed, vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Exact sums become doubles through their decimal text, which DuckDB converts
# with correct rounding, as Spark does for decimals.


def _int(cell: str, typ: str = "BIGINT") -> str:
    t = f"trim({cell}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {typ}) END)"


def _epoch(cell: str) -> str:
    v = _int(cell)
    return f"(CASE WHEN {v} BETWEEN -62135596800 AND 253402300799 THEN {v} END)"


def _flag(cell: str) -> str:
    t = f"lower(trim({cell}, {_WS}))"
    return f"(CASE WHEN {t} = 'true' THEN TRUE WHEN {t} = 'false' THEN FALSE END)"


def _current(table: str) -> str:
    return (
        f"SELECT l.src_file, l.line_no, l.landed_at, l.line FROM {table} l JOIN "
        f"(SELECT src_file, max(landed_at) AS landed_at FROM {table} GROUP BY src_file) m "
        f"ON l.src_file = m.src_file AND l.landed_at = m.landed_at"
    )


PARSED_VIEWS = f"""
tx_cur AS ({_current('tx_lines')}),
block_cur AS ({_current('block_lines')}),
contract_cur AS ({_current('contract_lines')}),
transactions AS (
  SELECT src_file, line_no,
    {_int('f[1]')} AS block_number,
    f[2] AS from_address,
    CASE WHEN f[3] <> 'null' THEN f[3] END AS to_address,
    {_int('f[4]', 'DECIMAL(38,0)')} AS value,
    {_int('f[5]')} AS gas,
    {_int('f[6]')} AS gas_price,
    {_epoch('f[7]')} AS block_timestamp
  FROM (SELECT src_file, line_no, string_split(line, ',') AS f FROM tx_cur) WHERE len(f) = 7
),
blocks AS (
  SELECT src_file, line_no,
    {_int('f[1]')} AS number,
    f[2] AS hash,
    f[3] AS miner,
    {_int('f[4]', 'DECIMAL(38,0)')} AS difficulty,
    {_int('f[5]')} AS size,
    {_int('f[6]')} AS gas_limit,
    {_int('f[7]')} AS gas_used,
    {_epoch('f[8]')} AS timestamp,
    {_int('f[9]')} AS transaction_count
  FROM (SELECT src_file, line_no, string_split(line, ',') AS f FROM block_cur) WHERE len(f) = 9
),
contracts AS (
  SELECT src_file, line_no,
    f[1] AS address,
    {_flag('f[2]')} AS is_erc20,
    {_flag('f[3]')} AS is_erc721,
    {_int('f[4]')} AS block_number,
    trim(f[5], {_WS}) AS block_timestamp
  FROM (SELECT src_file, line_no, string_split(line, ',') AS f FROM contract_cur) WHERE len(f) = 5
),
legs AS (
  SELECT src_file, line_no, to_address AS address, 'in' AS direction, from_address AS counterparty,
         value, block_timestamp, from_address, to_address
  FROM transactions WHERE value > 0 AND to_address IS NOT NULL
  UNION ALL
  SELECT src_file, line_no, from_address, 'out', to_address, value, block_timestamp, from_address, to_address
  FROM transactions WHERE value > 0 AND to_address IS NOT NULL
)"""


def _day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({ts} / 86400.0) AS INTEGER))"


def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', {_day(ts)}) AS DATE)"


# Round trips per address, computed with one window per address: a leg
# completes a pairing when its direction changed and its distance to the
# latest unchanged leg is odd; the last leg's completion is not counted.
_ROUND_TRIPS = """
round_trip_legs AS (
  SELECT address, direction, value,
         row_number() OVER w AS rn,
         lag(direction) OVER w AS prev,
         count(*) OVER (PARTITION BY address) AS n
  FROM legs
  WINDOW w AS (PARTITION BY address ORDER BY block_timestamp ASC NULLS LAST, from_address, to_address, value, direction)
),
round_trip_anchor AS (
  SELECT *, max(CASE WHEN prev IS NULL OR prev = direction THEN rn END)
              OVER (PARTITION BY address ORDER BY rn ROWS UNBOUNDED PRECEDING) AS anchor
  FROM round_trip_legs
),
round_trip_totals AS (
  SELECT address,
         CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> direction AND (rn - anchor) % 2 = 1 AND rn < n) AS BIGINT) AS round_trips,
         CAST(coalesce(sum(value) FILTER (WHERE direction = 'in'), 0) AS DECIMAL(38,0)) AS received,
         CAST(coalesce(sum(value) FILTER (WHERE direction = 'out'), 0) AS DECIMAL(38,0)) AS sent
  FROM round_trip_anchor GROUP BY address
)"""

MONTHLY_TRANSACTION_COUNT = f"""
SELECT {_month('block_timestamp')} AS month, count(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1"""

MONTHLY_AVERAGE_VALUE = f"""
SELECT {_month('block_timestamp')} AS month, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM transactions WHERE block_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1"""

MONTHLY_VALUE_TOTAL = f"""
SELECT {_month('block_timestamp')} AS month, count(*) AS tx_count,
       count(*) FILTER (WHERE value <> 0) AS nonzero_count, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM transactions WHERE block_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1"""

DAILY_TRANSACTION_STATS = f"""
SELECT {_day('block_timestamp')} AS day, count(*) AS tx_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(value) AS avg_value,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1"""

_OCCURRENCES = """
SELECT from_address AS address, TRUE AS is_sender, coalesce(to_address = from_address, FALSE) AS is_receiver, block_timestamp
FROM transactions
UNION ALL
SELECT to_address, FALSE, TRUE, block_timestamp FROM transactions
WHERE to_address IS NOT NULL AND to_address <> from_address"""

MONTHLY_ACTIVE_ADDRESSES = f"""
SELECT month, CAST(sum(s) AS BIGINT) AS senders, CAST(sum(r) AS BIGINT) AS receivers, count(*) AS active FROM (
  SELECT {_month('block_timestamp')} AS month, address, max(CAST(is_sender AS INT)) AS s, max(CAST(is_receiver AS INT)) AS r
  FROM ({_OCCURRENCES}) WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
) GROUP BY month"""

NEW_ADDRESSES_MONTHLY = f"""
SELECT {_month('first_ts')} AS month, count(*) AS new_addresses FROM (
  SELECT address, min(block_timestamp) AS first_ts FROM ({_OCCURRENCES}) WHERE block_timestamp IS NOT NULL GROUP BY 1
) GROUP BY 1"""

ADDRESS_FIRST_LAST_SEEN = f"""
SELECT address, count(*) AS tx_count, count(*) FILTER (WHERE is_sender) AS sent_count,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM ({_OCCURRENCES}) GROUP BY address"""

MONTHLY_TREND = f"""
SELECT month, tx_count, prev_tx_count, tx_count - prev_tx_count AS change,
       CAST(tx_count - prev_tx_count AS DOUBLE) / prev_tx_count AS pct_change,
       tx_count = max(tx_count) OVER () AS is_peak
FROM (
  SELECT month, tx_count,
         CASE WHEN lag(month) OVER (ORDER BY month) = CAST(month - INTERVAL 1 MONTH AS DATE)
              THEN lag(tx_count) OVER (ORDER BY month) END AS prev_tx_count
  FROM ({MONTHLY_TRANSACTION_COUNT})
)"""

VALUE_MAGNITUDE_HISTOGRAM = f"""
SELECT {_month('block_timestamp')} AS month,
       CAST(CASE WHEN value = 0 THEN 0 ELSE length(CAST(abs(value) AS VARCHAR)) END AS INTEGER) AS digits,
       count(*) AS transfers, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM transactions WHERE block_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2"""

LARGE_TRANSFERS = """
SELECT src_file, line_no, from_address, to_address, value, block_timestamp
FROM transactions WHERE value >= CAST('10000000000000000000000' AS DECIMAL(38,0))"""

TOP_SENDERS_BY_VALUE = """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address ASC NULLS LAST) AS INTEGER) AS rank, address, total_value, tx_count
FROM (SELECT from_address AS address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value, count(*) AS tx_count
      FROM transactions WHERE value IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""

TOP_ADDRESS_PAIRS = """
SELECT CAST(row_number() OVER (ORDER BY transfers DESC, total_value DESC, from_address, to_address) AS INTEGER) AS rank,
       from_address, to_address, transfers, total_value
FROM (SELECT from_address, to_address, count(*) AS transfers, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
      FROM transactions WHERE to_address IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 10"""

ADDRESS_COUNTERPARTY_DEGREE = """
SELECT address, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
  SELECT from_address AS address, 1 AS o, 0 AS i FROM (SELECT DISTINCT from_address, to_address FROM transactions WHERE to_address IS NOT NULL)
  UNION ALL
  SELECT to_address, 0, 1 FROM (SELECT DISTINCT from_address, to_address FROM transactions WHERE to_address IS NOT NULL)
) GROUP BY address"""

TOP_CONTRACTS_BY_VALUE = """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS INTEGER) AS rank, address, total_value FROM (
  SELECT t.address, t.total_value FROM
    (SELECT to_address AS address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM transactions
     WHERE value IS NOT NULL AND to_address IS NOT NULL GROUP BY 1) t
  JOIN contracts c ON c.address = t.address
) ORDER BY rank LIMIT 10"""

TOP_CONTRACTS_DISTINCT = """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS INTEGER) AS rank, address, total_value FROM (
  SELECT to_address AS address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM transactions
  WHERE value IS NOT NULL AND to_address IS NOT NULL AND to_address IN (SELECT address FROM contracts) GROUP BY 1
) ORDER BY rank LIMIT 10"""

TOP_CONTRACTS_BY_TX_COUNT = """
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, address) AS INTEGER) AS rank, address, tx_count, total_value FROM (
  SELECT c.address, CAST(coalesce(t.n, 0) AS BIGINT) AS tx_count, CAST(coalesce(t.s, 0) AS DECIMAL(38,0)) AS total_value
  FROM (SELECT DISTINCT address FROM contracts) c
  LEFT JOIN (SELECT to_address, count(*) AS n, sum(value) AS s FROM transactions WHERE to_address IS NOT NULL GROUP BY 1) t
  ON t.to_address = c.address
) ORDER BY rank LIMIT 10"""

TOP_MINERS_BY_SIZE = """
SELECT CAST(row_number() OVER (ORDER BY total_size DESC, miner ASC NULLS LAST) AS INTEGER) AS rank, miner, total_size FROM (
  SELECT miner, CAST(sum(size) AS BIGINT) AS total_size FROM blocks WHERE size IS NOT NULL AND size <> 0 GROUP BY 1
) ORDER BY rank LIMIT 10"""

TOP_MINERS_BY_BLOCKS = """
SELECT CAST(row_number() OVER (ORDER BY blocks DESC, miner ASC NULLS LAST) AS INTEGER) AS rank, miner, blocks, total_size FROM (
  SELECT miner, count(DISTINCT number) AS blocks,
         CAST(coalesce(sum(size) FILTER (WHERE size IS NOT NULL), 0) AS BIGINT) AS total_size
  FROM (SELECT DISTINCT miner, number, size FROM blocks WHERE number IS NOT NULL) GROUP BY 1
) ORDER BY rank LIMIT 10"""

MINER_MONTHLY_SHARE = f"""
SELECT month, miner, blocks, CAST(blocks AS DOUBLE) / sum(blocks) OVER (PARTITION BY month) AS share FROM (
  SELECT {_month('ts')} AS month, miner, count(*) AS blocks FROM (
    SELECT number, min(timestamp) AS ts, arg_min(miner, (timestamp, miner)) AS miner
    FROM blocks WHERE number IS NOT NULL AND timestamp IS NOT NULL GROUP BY number
  ) GROUP BY 1, 2
)"""

WASH_TRADING_SUSPECTS = f"""
SELECT CAST(row_number() OVER (ORDER BY round_trips DESC, address) AS INTEGER) AS rank, address, round_trips
FROM round_trip_totals
WHERE round_trips > 10 AND received * 20 > sent * 19 AND received * 20 < sent * 21
ORDER BY rank LIMIT 10"""

ROUND_TRIP_COUNTS = "SELECT address, round_trips FROM round_trip_totals"

ADDRESS_FLOWS = """
SELECT address,
       CAST(coalesce(sum(value) FILTER (WHERE direction = 'in'), 0) AS DECIMAL(38,0)) AS received,
       CAST(coalesce(sum(value) FILTER (WHERE direction = 'out'), 0) AS DECIMAL(38,0)) AS sent,
       count(*) FILTER (WHERE direction = 'in') AS legs_in,
       count(*) FILTER (WHERE direction = 'out') AS legs_out
FROM legs GROUP BY address"""

TRANSFER_LEGS = """
SELECT src_file, line_no, address, direction, counterparty, value, block_timestamp FROM legs"""

SELF_TRANSFERS = """
SELECT from_address AS address, count(*) AS transfers, CAST(sum(value) AS DECIMAL(38,0)) AS total_value,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM transactions WHERE value IS NOT NULL AND from_address = to_address GROUP BY 1"""

FORK_DAILY_GAS_PRICE = f"""
SELECT {_day('block_timestamp')} AS day, CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM transactions WHERE gas_price IS NOT NULL AND block_timestamp >= 1506816000 AND block_timestamp < 1509494400
GROUP BY 1"""


def _fork_ranking(key: str, start: int, end: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY avg_value DESC, address ASC NULLS LAST) AS INTEGER) AS rank, address, avg_value FROM (
  SELECT {key} AS address, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value FROM transactions
  WHERE value IS NOT NULL AND block_timestamp >= {start} AND block_timestamp < {end} GROUP BY 1
) ORDER BY rank LIMIT 10"""


FORK_TOP_SENDERS = _fork_ranking("from_address", 1506816000, 1509494400)
FORK_TOP_RECEIVERS = _fork_ranking("to_address", 1506816000, 1509494400)
FORK_TOP_SENDERS_2D = _fork_ranking("from_address", 1507939200, 1508112000)
FORK_TOP_RECEIVERS_2D = _fork_ranking("to_address", 1508112000, 1508284800)

FORK_GAS_IMPACT = """
SELECT CASE WHEN block_timestamp < 1508112000 THEN 'before' ELSE 'after' END AS period, count(*) AS tx_count,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM transactions WHERE gas_price IS NOT NULL AND block_timestamp >= 1506816000 AND block_timestamp < 1509494400
GROUP BY 1"""

MONTHLY_GAS_PRICE = f"""
SELECT {_month('block_timestamp')} AS month, CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM transactions WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""

MONTHLY_CONTRACT_COMPLEXITY = f"""
SELECT month, CAST(CAST(sd // n AS VARCHAR) AS DOUBLE) AS avg_difficulty, CAST(sg // n AS BIGINT) AS avg_gas_used FROM (
  SELECT {_month('b.timestamp')} AS month, count(*) AS n,
         CAST(sum(b.difficulty) AS HUGEINT) AS sd, CAST(sum(b.gas_used) AS HUGEINT) AS sg
  FROM blocks b JOIN contracts c ON b.number = c.block_number
  WHERE b.number IS NOT NULL AND b.difficulty IS NOT NULL AND b.timestamp IS NOT NULL AND b.gas_used IS NOT NULL
  GROUP BY 1
) ORDER BY month"""

GAS_PRICE_SEASONALITY = f"""
SELECT CAST(month(m) AS INTEGER) AS month_of_year, count(DISTINCT year(m)) AS years, CAST(sum(c) AS BIGINT) AS tx_count,
       CAST(CAST(sum(s) AS VARCHAR) AS DOUBLE) / sum(c) AS avg_gas_price
FROM (SELECT {_month('block_timestamp')} AS m, count(*) AS c, sum(gas_price) AS s FROM transactions
      WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1)
GROUP BY 1"""

COMPLEXITY_GAS_CORRELATION = f"""
SELECT CAST(year(month) AS INTEGER) AS year, count(*) AS months,
       CASE WHEN count(*) >= 2 AND var_pop(avg_difficulty) > 0 AND var_pop(CAST(avg_gas_used AS DOUBLE)) > 0
            THEN corr(avg_difficulty, CAST(avg_gas_used AS DOUBLE)) END AS correlation
FROM ({MONTHLY_CONTRACT_COMPLEXITY}) GROUP BY 1"""

GAS_PRICE_TREND_FIT = f"""
SELECT count(*) AS months,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM (SELECT CAST(12 * (year(month) - 2015) + month(month) - 1 AS DOUBLE) AS x, avg_gas_price AS y
      FROM ({MONTHLY_GAS_PRICE}))"""

GAS_PRICE_DAILY_PERCENTILES = f"""
SELECT day, any_value(n) AS n,
       min(gas_price) FILTER (WHERE cum * 2 >= n) AS p50,
       min(gas_price) FILTER (WHERE cum * 10 >= n * 9) AS p90
FROM (
  SELECT day, gas_price, sum(c) OVER (PARTITION BY day ORDER BY gas_price ROWS UNBOUNDED PRECEDING) AS cum,
         sum(c) OVER (PARTITION BY day) AS n
  FROM (SELECT {_day('block_timestamp')} AS day, gas_price, count(*) AS c FROM transactions
        WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1, 2)
) GROUP BY day"""

GAS_PRICE_MOVING_AVERAGE = f"""
SELECT day, CAST(sum(c) OVER w AS BIGINT) AS window_count, CAST(CAST(sum(s) OVER w AS VARCHAR) AS DOUBLE) / sum(c) OVER w AS avg_gas_price_7d
FROM (SELECT {_day('block_timestamp')} AS day, count(*) AS c, sum(gas_price) AS s FROM transactions
      WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1)
WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

MONTHLY_GAS_LIMIT = f"""
SELECT {_month('timestamp')} AS month, count(*) AS blocks,
       CAST(CAST(sum(gas_limit) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_limit,
       CASE WHEN sum(gas_limit) <> 0 THEN CAST(CAST(sum(gas_used) AS VARCHAR) AS DOUBLE) / CAST(CAST(sum(gas_limit) AS VARCHAR) AS DOUBLE) END AS utilisation
FROM blocks WHERE timestamp IS NOT NULL AND gas_limit IS NOT NULL AND gas_used IS NOT NULL GROUP BY 1"""

_DISTINCT_STEPS = """
SELECT number, ts AS timestamp, lag(number) OVER (ORDER BY number) AS prev_number, lag(ts) OVER (ORDER BY number) AS prev_timestamp
FROM (SELECT number, min(timestamp) AS ts FROM blocks WHERE number IS NOT NULL AND timestamp IS NOT NULL GROUP BY number)"""

BLOCK_INTERVAL_STATS = f"""
SELECT {_month('timestamp')} AS month, count(*) AS steps,
       CAST(CAST(sum(timestamp - prev_timestamp) AS VARCHAR) AS DOUBLE) / CAST(CAST(sum(number - prev_number) AS VARCHAR) AS DOUBLE) AS avg_block_seconds
FROM ({_DISTINCT_STEPS}) WHERE prev_number IS NOT NULL GROUP BY 1"""

BLOCK_TIME_ORDER_VIOLATIONS = f"""
SELECT number, timestamp, prev_number, prev_timestamp FROM ({_DISTINCT_STEPS})
WHERE prev_number IS NOT NULL AND timestamp < prev_timestamp"""

MONTHLY_BLOCK_DIFFICULTY = f"""
SELECT {_month('ts')} AS month, count(*) AS blocks,
       CAST(CAST(sum(d) AS VARCHAR) AS DOUBLE) / count(d) AS avg_difficulty,
       CAST(CAST(sum(s) AS VARCHAR) AS DOUBLE) / count(s) AS avg_size
FROM (
  SELECT number, min(timestamp) AS ts,
         arg_min(difficulty, (timestamp, src_file, line_no)) AS d, arg_min(size, (timestamp, src_file, line_no)) AS s
  FROM blocks WHERE number IS NOT NULL AND timestamp IS NOT NULL GROUP BY number
) GROUP BY 1"""

CONTRACTS_CREATED_MONTHLY = f"""
SELECT {_month('created')} AS month, count(*) AS contracts, CAST(sum(erc20) AS BIGINT) AS erc20 FROM (
  SELECT c.address, min(b.ts) AS created, max(CAST(coalesce(c.is_erc20, FALSE) AS INT)) AS erc20
  FROM contracts c LEFT JOIN (SELECT number, min(timestamp) AS ts FROM blocks
                              WHERE number IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1) b
  ON b.number = c.block_number
  WHERE c.block_number IS NOT NULL GROUP BY c.address
) WHERE created IS NOT NULL GROUP BY 1"""

CONTRACT_TX_SHARE_MONTHLY = f"""
SELECT month, count(*) AS tx_count, count(*) FILTER (WHERE is_contract) AS contract_tx_count,
       count(*) FILTER (WHERE to_address IS NULL) AS creations,
       CAST(count(*) FILTER (WHERE is_contract) AS DOUBLE) / count(*) AS share
FROM (SELECT {_month('block_timestamp')} AS month, to_address,
             to_address IN (SELECT address FROM contracts) AS is_contract
      FROM transactions WHERE block_timestamp IS NOT NULL)
GROUP BY 1"""

CONTRACTS_WITHOUT_BLOCK = """
SELECT address, block_number, count(*) AS rows FROM contracts
WHERE block_number IS NOT NULL AND block_number NOT IN (SELECT number FROM blocks WHERE number IS NOT NULL)
GROUP BY 1, 2"""

TRANSACTIONS_WITHOUT_BLOCK = """
SELECT src_file, line_no, block_number, block_timestamp FROM transactions
WHERE block_number IS NOT NULL AND block_number NOT IN (SELECT number FROM blocks WHERE number IS NOT NULL)"""

BLOCK_TX_COUNT_RECONCILIATION = """
SELECT p.number, p.reported, CAST(coalesce(t.found, 0) AS BIGINT) AS found
FROM (SELECT DISTINCT number, transaction_count AS reported FROM blocks
      WHERE number IS NOT NULL AND transaction_count IS NOT NULL) p
LEFT JOIN (SELECT block_number, count(*) AS found FROM transactions WHERE block_number IS NOT NULL GROUP BY 1) t
ON t.block_number = p.number
WHERE coalesce(t.found, 0) <> p.reported"""

TIMESTAMP_BLOCK_MISMATCH = """
SELECT t.src_file, t.line_no, t.block_number, t.block_timestamp, b.block_time
FROM transactions t JOIN (SELECT number, min(timestamp) AS block_time FROM blocks
                          WHERE number IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1) b
ON b.number = t.block_number
WHERE t.block_timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM blocks x WHERE x.number = t.block_number AND x.timestamp = t.block_timestamp)"""

DUPLICATE_TRANSACTION_LINES = f"""
SELECT line, count(*) AS copies, count(DISTINCT src_file) AS files FROM tx_cur
WHERE len(string_split(line, ',')) = 7 AND trim(string_split(line, ',')[1], {_WS}) <> 'block_number'
GROUP BY line HAVING count(*) >= 2"""

ADDRESS_CASE_CONFLICTS = """
SELECT folded, count(*) AS spellings, CAST(sum(c) AS BIGINT) AS occurrences FROM (
  SELECT translate(a, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, a, count(*) AS c FROM (
    SELECT from_address AS a FROM transactions UNION ALL
    SELECT to_address FROM transactions WHERE to_address IS NOT NULL
  ) GROUP BY 1, 2
) GROUP BY folded HAVING count(*) >= 2"""

LINE_WIDTH_PROFILE = """
SELECT source, fields, count(*) AS lines, fields = expected AS expected FROM (
  SELECT 'transactions' AS source, CAST(len(string_split(line, ',')) AS INTEGER) AS fields, 7 AS expected FROM tx_cur
  UNION ALL SELECT 'blocks', CAST(len(string_split(line, ',')) AS INTEGER), 9 FROM block_cur
  UNION ALL SELECT 'contracts', CAST(len(string_split(line, ',')) AS INTEGER), 5 FROM contract_cur
) GROUP BY source, fields, expected"""


def _reasons(source: str, cur: str, width: int, header: str, cells: str, numeric: list[str]) -> str:
    bad = " OR ".join(f"{c} IS NULL" for c in numeric)
    return f"""
  SELECT '{source}' AS source, src_file,
         CASE WHEN len(f) <> {width} THEN 'width'
              WHEN trim(f[1], {_WS}) = '{header}' THEN 'header'
              WHEN {bad} THEN 'bad_number' END AS reason
  FROM (SELECT src_file, f, {cells} FROM (SELECT src_file, string_split(line, ',') AS f FROM {cur}))"""


REJECTED_LINES_REPORT = f"""
SELECT source, reason, count(*) AS lines, count(DISTINCT src_file) AS files FROM (
{_reasons('transactions', 'tx_cur', 7, 'block_number',
          f"{_int('f[1]')} AS block_number, {_int('f[4]', 'DECIMAL(38,0)')} AS value, {_int('f[5]')} AS gas, "
          f"{_int('f[6]')} AS gas_price, {_epoch('f[7]')} AS block_timestamp",
          ['block_number', 'value', 'gas', 'gas_price', 'block_timestamp'])}
  UNION ALL
{_reasons('blocks', 'block_cur', 9, 'number',
          f"{_int('f[1]')} AS number, {_int('f[4]', 'DECIMAL(38,0)')} AS difficulty, {_int('f[5]')} AS size, "
          f"{_int('f[6]')} AS gas_limit, {_int('f[7]')} AS gas_used, {_epoch('f[8]')} AS timestamp, "
          f"{_int('f[9]')} AS transaction_count",
          ['number', 'difficulty', 'size', 'gas_limit', 'gas_used', 'timestamp', 'transaction_count'])}
  UNION ALL
{_reasons('contracts', 'contract_cur', 5, 'address', f"{_int('f[4]')} AS block_number", ['block_number'])}
) WHERE reason IS NOT NULL GROUP BY source, reason"""

REDELIVERED_FILES = """
WITH everything AS (
  SELECT * FROM tx_lines UNION ALL SELECT * FROM block_lines UNION ALL SELECT * FROM contract_lines
),
per_file AS (
  SELECT src_file, count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM everything GROUP BY src_file HAVING count(DISTINCT landed_at) >= 2
),
per_line AS (
  SELECT e.src_file, e.line_no, count(*) AS copies, count(DISTINCT e.line) AS texts
  FROM everything e JOIN per_file p USING (src_file) GROUP BY 1, 2
)
SELECT p.src_file, p.landings, p.first_landed_at, p.last_landed_at,
       coalesce(bool_and(l.copies = p.landings AND l.texts = 1), TRUE) AS identical
FROM per_file p LEFT JOIN per_line l USING (src_file)
GROUP BY 1, 2, 3, 4"""

LATE_FILES = """
SELECT src_file, landed_at, to_timestamp(newest) AS newest_block_time,
       (epoch_us(landed_at) / 1e6 - newest) / 86400.0 AS delay_days
FROM (
  SELECT m.src_file, m.landed_at, n.newest FROM
    (SELECT src_file, max(block_timestamp) AS newest FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1) n
    JOIN (SELECT src_file, max(landed_at) AS landed_at FROM tx_lines GROUP BY 1) m USING (src_file)
  UNION ALL
  SELECT m.src_file, m.landed_at, n.newest FROM
    (SELECT src_file, max(timestamp) AS newest FROM blocks WHERE timestamp IS NOT NULL GROUP BY 1) n
    JOIN (SELECT src_file, max(landed_at) AS landed_at FROM block_lines GROUP BY 1) m USING (src_file)
) WHERE (epoch_us(landed_at) / 1e6 - newest) / 86400.0 > 7"""

DATE_LABELS = f"""
SELECT day, strftime(day, '%B') AS month_name, strftime(day, '%Y') AS year, strftime(day, '%d.%m.%y') AS day_label,
       strftime(day, '%y.%m') AS month_label, strftime(day, '%m/%d/%y') AS us_date
FROM (SELECT DISTINCT {_day('block_timestamp')} AS day FROM transactions WHERE block_timestamp IS NOT NULL)"""

MINER_REPORT_LINES = f"""
SELECT rank, miner || ',' || CAST(total_size AS VARCHAR) AS line FROM ({TOP_MINERS_BY_SIZE})"""

CONTRACT_REPORT_LINES = f"""
SELECT rank, address || ': ' || CAST(total_value AS VARCHAR) AS line FROM ({TOP_CONTRACTS_BY_VALUE})"""

WASH_SUSPECT_REPORT_LINES = f"""
SELECT rank, CAST(rank AS VARCHAR) || chr(9) || '"' || address || ',' || CAST(round_trips AS VARCHAR) || '"' AS line
FROM ({WASH_TRADING_SUSPECTS})"""

KEY_VALUE_EXPORT = f"""
SELECT month, '["' || strftime(month, '%B') || '", "' || strftime(month, '%Y') || '"]' || chr(9) || CAST(tx_count AS VARCHAR) AS line
FROM ({MONTHLY_TRANSACTION_COUNT})"""

PARSE_TRANSACTIONS = "SELECT * FROM transactions"
PARSE_BLOCKS = "SELECT * FROM blocks"
PARSE_CONTRACTS = "SELECT * FROM contracts"

WASH_TRADING_BY_PERIOD = f"""
WITH ylegs AS (
  SELECT *, CAST(year({_day('block_timestamp')}) AS INTEGER) AS year FROM legs WHERE block_timestamp IS NOT NULL
),
o AS (
  SELECT year, address, direction, value, row_number() OVER w AS rn, lag(direction) OVER w AS prev,
         count(*) OVER (PARTITION BY year, address) AS n
  FROM ylegs
  WINDOW w AS (PARTITION BY year, address ORDER BY block_timestamp, from_address, to_address, value, direction)
),
a AS (
  SELECT *, max(CASE WHEN prev IS NULL OR prev = direction THEN rn END)
              OVER (PARTITION BY year, address ORDER BY rn ROWS UNBOUNDED PRECEDING) AS anchor FROM o
),
t AS (
  SELECT year, address,
         count(*) FILTER (WHERE prev IS NOT NULL AND prev <> direction AND (rn - anchor) % 2 = 1 AND rn < n) AS round_trips,
         coalesce(sum(value) FILTER (WHERE direction = 'in'), 0) AS received,
         coalesce(sum(value) FILTER (WHERE direction = 'out'), 0) AS sent
  FROM a GROUP BY 1, 2
)
SELECT year, rank, address, round_trips FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY round_trips DESC, address) AS INTEGER) AS rank,
         address, CAST(round_trips AS BIGINT) AS round_trips
  FROM t WHERE round_trips > 10 AND received * 20 > sent * 19 AND received * 20 < sent * 21
) WHERE rank <= 10"""


ADDRESS_ACTIVITY_SESSIONS = """
WITH per_ts AS (
  SELECT from_address AS address, block_timestamp AS ts, count(*) AS c, sum(value) AS s
  FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY address ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY address ORDER BY ts) > 86400 THEN ts END AS start_here
  FROM per_ts
),
tagged AS (
  SELECT *, max(start_here) OVER (PARTITION BY address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_start
  FROM marked
)
SELECT address, session_start, max(ts) AS session_end, CAST(sum(c) AS BIGINT) AS tx_count,
       CAST(coalesce(sum(s), 0) AS DECIMAL(38,0)) AS total_value
FROM tagged GROUP BY address, session_start"""

HEAVY_HITTER_RECEIVERS = """
SELECT to_address AS address, count(*) AS est_count FROM transactions
WHERE to_address IS NOT NULL GROUP BY 1
HAVING CAST(count(*) AS DOUBLE) >= (SELECT CAST(count(*) AS DOUBLE) FROM transactions WHERE to_address IS NOT NULL) * 0.01"""

# Statements by report name.
REFERENCE_SQL: dict[str, str] = {
    "parse_transactions": PARSE_TRANSACTIONS,
    "parse_blocks": PARSE_BLOCKS,
    "parse_contracts": PARSE_CONTRACTS,
    "monthly_transaction_count": MONTHLY_TRANSACTION_COUNT,
    "monthly_average_value": MONTHLY_AVERAGE_VALUE,
    "monthly_value_total": MONTHLY_VALUE_TOTAL,
    "daily_transaction_stats": DAILY_TRANSACTION_STATS,
    "monthly_active_addresses": MONTHLY_ACTIVE_ADDRESSES,
    "new_addresses_monthly": NEW_ADDRESSES_MONTHLY,
    "address_first_last_seen": ADDRESS_FIRST_LAST_SEEN,
    "monthly_trend": MONTHLY_TREND,
    "value_magnitude_histogram": VALUE_MAGNITUDE_HISTOGRAM,
    "large_transfers": LARGE_TRANSFERS,
    "top_senders_by_value": TOP_SENDERS_BY_VALUE,
    "top_address_pairs": TOP_ADDRESS_PAIRS,
    "address_counterparty_degree": ADDRESS_COUNTERPARTY_DEGREE,
    "top_contracts_by_value": TOP_CONTRACTS_BY_VALUE,
    "top_contracts_distinct": TOP_CONTRACTS_DISTINCT,
    "top_contracts_by_tx_count": TOP_CONTRACTS_BY_TX_COUNT,
    "top_miners_by_size": TOP_MINERS_BY_SIZE,
    "top_miners_by_blocks": TOP_MINERS_BY_BLOCKS,
    "miner_monthly_share": MINER_MONTHLY_SHARE,
    "wash_trading_suspects": WASH_TRADING_SUSPECTS,
    "wash_trading_by_period": WASH_TRADING_BY_PERIOD,
    "round_trip_counts": ROUND_TRIP_COUNTS,
    "address_flows": ADDRESS_FLOWS,
    "transfer_legs": TRANSFER_LEGS,
    "self_transfers": SELF_TRANSFERS,
    "fork_daily_gas_price": FORK_DAILY_GAS_PRICE,
    "fork_top_senders": FORK_TOP_SENDERS,
    "fork_top_receivers": FORK_TOP_RECEIVERS,
    "fork_top_senders_2d": FORK_TOP_SENDERS_2D,
    "fork_top_receivers_2d": FORK_TOP_RECEIVERS_2D,
    "fork_gas_impact": FORK_GAS_IMPACT,
    "monthly_gas_price": MONTHLY_GAS_PRICE,
    "monthly_contract_complexity": MONTHLY_CONTRACT_COMPLEXITY,
    "gas_price_seasonality": GAS_PRICE_SEASONALITY,
    "complexity_gas_correlation": COMPLEXITY_GAS_CORRELATION,
    "gas_price_trend_fit": GAS_PRICE_TREND_FIT,
    "gas_price_daily_percentiles": GAS_PRICE_DAILY_PERCENTILES,
    "gas_price_moving_average": GAS_PRICE_MOVING_AVERAGE,
    "monthly_gas_limit": MONTHLY_GAS_LIMIT,
    "block_interval_stats": BLOCK_INTERVAL_STATS,
    "block_time_order_violations": BLOCK_TIME_ORDER_VIOLATIONS,
    "monthly_block_difficulty": MONTHLY_BLOCK_DIFFICULTY,
    "contracts_created_monthly": CONTRACTS_CREATED_MONTHLY,
    "contract_tx_share_monthly": CONTRACT_TX_SHARE_MONTHLY,
    "contracts_without_block": CONTRACTS_WITHOUT_BLOCK,
    "transactions_without_block": TRANSACTIONS_WITHOUT_BLOCK,
    "block_tx_count_reconciliation": BLOCK_TX_COUNT_RECONCILIATION,
    "timestamp_block_mismatch": TIMESTAMP_BLOCK_MISMATCH,
    "duplicate_transaction_lines": DUPLICATE_TRANSACTION_LINES,
    "address_case_conflicts": ADDRESS_CASE_CONFLICTS,
    "line_width_profile": LINE_WIDTH_PROFILE,
    "rejected_lines_report": REJECTED_LINES_REPORT,
    "redelivered_files": REDELIVERED_FILES,
    "late_files": LATE_FILES,
    "date_labels": DATE_LABELS,
    "miner_report_lines": MINER_REPORT_LINES,
    "contract_report_lines": CONTRACT_REPORT_LINES,
    "wash_suspect_report_lines": WASH_SUSPECT_REPORT_LINES,
    "key_value_export": KEY_VALUE_EXPORT,
    "address_activity_sessions": ADDRESS_ACTIVITY_SESSIONS,
    "heavy_hitter_receivers": HEAVY_HITTER_RECEIVERS,
}


# Reports whose doubles come from floating-point aggregates (correlation,
# regression) that may differ between engines in the last digits.
FLOATING_AGGREGATES = {"complexity_gas_correlation", "gas_price_trend_fit"}


def reference_sql(name: str) -> str:
    """The full DuckDB statement for report ``name``: parsed views, then its body."""
    body = REFERENCE_SQL[name].strip()
    views = PARSED_VIEWS
    if name in ("wash_trading_suspects", "round_trip_counts", "wash_suspect_report_lines"):
        views = views + "," + _ROUND_TRIPS
    if body.upper().startswith("WITH "):
        return f"WITH {views},\n{body[5:]}"
    return f"WITH {views}\n{body}"
