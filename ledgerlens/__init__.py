"""ledgerlens: Spark-native analytics over public-ledger export files.

The library turns the raw text lines of transaction, block and contract
export files into typed DataFrames and computes activity, ranking,
wash-trading, fork, gas and data-quality reports from them.  Every report is
a lazy DataFrame built from Spark's own operators, so Catalyst plans it and
the caller's action runs it on the cluster.

Layout:

* ``ledgerlens.functions`` - column expressions: strict number parsing,
  UTC calendar buckets, exact means and text labels.
* ``ledgerlens.sources`` - reading landed line tables, keeping the latest
  landing of each file, typed parsing, batch ingest and output sinks.
* ``ledgerlens.operators`` - reusable multi-step operators: top-k,
  transfer legs, skew-tolerant round-trip counting, graph iterations,
  percentiles and sessions.
* ``ledgerlens.plans`` - the reports themselves, grouped by subject.
* ``ledgerlens.streaming`` - incremental, restartable processing of file
  landings in landing order.
* ``ledgerlens.jobs`` - one function per report taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
