"""Iterative graph algorithms over DataFrames of edges.

Both algorithms keep nodes and edges as DataFrames, so every iteration is a
join and an aggregation that Spark distributes.  Lineage is cut with
``DataFrame.checkpoint()`` into the session's shared checkpoint folder, so a
lost executor recomputes at most one iteration and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

DAMPING = 0.85


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-10,
    max_iter: int = 300,
) -> DataFrame:
    """PageRank with dangling mass spread evenly: ``node, pagerank``.

    ``nodes`` has one ``node`` column; ``edges`` has ``src, dst, w`` with
    positive weights and no self-loops.  Iterates
    ``PR(v) = (1 - d)/N + d * (sum_a PR(a) w(a,v)/W(a) + dangling/N)`` until
    the L1 change falls below ``tol``.  Each iteration runs one small
    action to read the dangling mass and the change.
    """
    checkpoint_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank")).limit(0)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("pr"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("pr"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (
            norm.join(ranks.select(F.col("node").alias("src"), "pr"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("pr") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "node", "left").select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("pr"),
            F.col("pr").alias("old"),
        )
        new = new.checkpoint()  # computed once; the next iteration starts from its files
        stats = new.agg(
            F.sum(F.abs(F.col("pr") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("pr"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "has_out", "pr")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {stats['delta']} after {max_iter} iterations")
    return ranks.select("node", F.col("pr").alias("pagerank"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its connected component: ``node, component``.

    Alternates the large-star and small-star operations (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until every
    component is a star around its smallest node; each star step is a
    grouped minimum and a join, so a high-degree node never gathers its
    neighbours in one place.  ``edges`` has columns ``a, b`` (undirected).
    Each is kept once, from its larger to its smaller end.
    """
    checkpoint_dir(nodes.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        if _all_stars(links):
            break
        links = _small_star(_large_star(links)).checkpoint()
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return nodes.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    end = lambda node, smaller: F.struct(F.col(node).alias("node"), F.lit(smaller).alias("smaller"), F.lit(1 - smaller).alias("larger"))
    ends = F.array(end("a", 1), end("b", 0))
    sides = links.select(F.inline(ends)).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return sides.agg(F.count_if((F.col("smaller") > 1) | ((F.col("smaller") == 1) & (F.col("larger") == 1)))).first()[0] == 0


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood, itself included."""
    smallest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    return links.join(smallest, "b", "left").select("a", F.coalesce("m", "b").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    pairs = F.array(*[F.struct(F.col(end).alias("a"), F.col("m").alias("b")) for end in ("a", "b")])
    return links.join(smallest, "a").select(F.inline(pairs)).where(F.col("a") != F.col("b")).distinct()


def passable(edges: DataFrame) -> DataFrame:
    """The ``edges`` that a way round can pass: their ``sender`` also receives and their ``recipient`` also sends."""
    checkpoint_dir(edges.sparkSession)
    sides = F.array(*[F.struct(F.col(end).alias("end"), F.lit(end == "sender").alias("sends")) for end in ("sender", "recipient")])
    both = edges.select(F.inline(sides)).groupBy("end").agg(F.bool_or("sends").alias("sends"), F.bool_or(~F.col("sends")).alias("receives"))
    both = both.where("sends and receives").select("end").checkpoint()
    for end in ("sender", "recipient"):
        edges = edges.join(both.withColumnRenamed("end", end), end, "left_semi")
    return edges


def _spread(labels: DataFrame, edges: DataFrame, part: str, max_rounds: int) -> DataFrame:
    """Give each node the smallest ``label`` of all nodes from which ``edges`` (``a`` to ``b``) lead to it."""
    keys = [part, "node"]
    changed = labels
    for _ in range(max_rounds):
        # Only nodes whose label has just changed have something new to pass on.
        passed = edges.join(changed.withColumnRenamed("node", "a"), [part, "a"]).groupBy(part, F.col("b").alias("node")).agg(F.min("label").alias("_new"))
        new = labels.join(passed, keys, "left").select(*keys, F.least("label", "_new").alias("label"), F.coalesce(F.col("_new") < F.col("label"), F.lit(False)).alias("_moved")).checkpoint()
        labels, changed = new.drop("_moved"), new.where("_moved").drop("_moved")
        if changed.isEmpty():
            return labels
    raise RuntimeError(f"labels still change after {max_rounds} rounds")


def strong_components(edges: DataFrame, part: str, max_rounds: int = 1000) -> DataFrame:
    """Strongly connected components with at least two nodes: ``part, node, component``.

    ``edges`` has ``part, a, b`` without repeats or loops; every value of
    ``part`` is a graph of its own, and all are worked on at once.  The
    component is named after its smallest node.

    Nodes that lack an edge in or out are taken away first, again and again.
    Then the smallest node names spread along the edges: a name's own node and
    all that lead back to it within the same name are one component.  The rest
    goes on without them, keeping only edges between nodes of one name.
    """
    checkpoint_dir(edges.sparkSession)
    found = None
    edges = edges.select(part, "a", "b").checkpoint()
    for _ in range(max_rounds):
        size = edges.count()
        while size:
            starts, ends = edges.select(part, F.col("a").alias("b")).distinct(), edges.select(part, F.col("b").alias("a")).distinct()
            edges = edges.join(starts, [part, "b"], "left_semi").join(ends, [part, "a"], "left_semi").select(part, "a", "b").checkpoint()
            before, size = size, edges.count()
            if size == before:
                break
        if not size:
            break
        nodes = edges.select(part, F.col("a").alias("node")).distinct()
        names = _spread(nodes.withColumn("label", F.col("node")).checkpoint(), edges, part, max_rounds)
        name = lambda end: names.select(part, F.col("node").alias(end), F.col("label").alias(f"_{end}"))
        alike = edges.join(name("a"), [part, "a"]).join(name("b"), [part, "b"]).where("_a = _b").select(part, "a", "b", F.col("_a").alias("name")).checkpoint()
        # Backwards from each name's own node: those it reaches get the label 0.
        marks = names.select(part, "node", F.when(F.col("node") == F.col("label"), 0).otherwise(1).alias("label")).checkpoint()
        back = _spread(marks, alike.select(part, F.col("b").alias("a"), F.col("a").alias("b")), part, max_rounds).where("label = 0")
        whole = back.select(part, "node").join(names.withColumnRenamed("label", "component"), [part, "node"])
        found = whole if found is None else found.unionByName(whole)
        done = back.select(part, F.col("node").alias("a"))
        edges = alike.drop("name").join(done, [part, "a"], "left_anti").join(done.withColumnRenamed("a", "b"), [part, "b"], "left_anti").select(part, "a", "b").checkpoint()
    else:
        raise RuntimeError(f"components are still missing after {max_rounds} rounds")
    if found is None:
        return edges.select(part, F.col("a").alias("node"), F.col("b").alias("component"))
    sized = found.checkpoint()
    several = sized.groupBy(part, "component").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return sized.join(several, [part, "component"]).select(part, "node", "component")
