"""Judge URLs by a list of rules: a blocked Bloom filter in front of an exact hash join.

A rule is a canonical URL without scheme, ``host/path``.  It covers its host,
all subdomains and every path that starts with its own.  A URL therefore has
few candidate rules: each ending of its host with each start of its path that
is as long as some rule's.  The filter drops nearly all candidates that are
not listed before anything is shuffled; the join drops the rest.  Everything
is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import may_contain

def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(host: Column, path: Column, lengths: list[int]) -> Column:
    """All ``host/path`` strings that a rule for this URL could have."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, *, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages``.

    ``pages`` has ``url``; ``rules`` has ``host, path, verdict``.  The longest
    rule that fits wins; of equal rules the alphabetically last verdict.
    Where none fits, ``rule`` is NULL and the verdict is ``otherwise``.
    NULL urls have an empty host and path, which no rule fits.  Columns of
    ``pages`` with one of the new names are replaced.
    """
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(F.concat("host", "path").alias("candidate"), F.length("path").alias("n"), "verdict")
    listed = listed.groupBy("candidate").agg(F.max("verdict").alias("verdict"), F.max("n").alias("n"))
    lengths = [row["n"] for row in listed.select("n").distinct().collect()]  # at most one for each possible path length
    candidate = F.col("candidate")
    may_be_listed = may_contain(listed, "candidate", candidate)

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    page = F.struct(*[F.col(c) for c in kept], url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), page.alias("page"))
    # One candidate is NULL and always stays, so that a page without a rule keeps its row.
    possible = F.concat(F.array(F.lit(None).cast("string")), _candidates(F.col("page.host"), F.col("page.path"), lengths))
    kept_rows = rows.withColumn("candidate", F.explode(possible)).where(candidate.isNull() | may_be_listed)
    matches = kept_rows.join(listed.select("candidate", "verdict"), "candidate", "left")
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("candidate").alias("length"), "candidate", "verdict")))
    judged = matches.groupBy("row").agg(F.first("page").alias("page"), best.alias("best"))
    return judged.select(
        "page.*", F.col("best.candidate").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
