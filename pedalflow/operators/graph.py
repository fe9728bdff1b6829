"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of the current node values with the edges followed
by an aggregation per node, all inside Spark.  Lineage is cut every few
iterations with ``DataFrame.checkpoint()`` into the session's checkpoint
folder, so a lost executor replays at most those iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label-spreading steps planned together between two convergence checks.
CC_STEPS_PER_JOB = 4
# PageRank iterations planned together between two convergence checks.
STEPS_PER_JOB = 10


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` and is treated as
    undirected.  Each step gives every node the smallest label among itself
    and its neighbours (one join and one aggregation over the adjacency with
    self-loops added); labels only decrease, so a step that changes nothing
    has reached the answer.  Labels that still change after
    ``max_iterations`` steps are an error.  Several steps are planned per Spark job and the
    labels are checkpointed between jobs.
    """
    ids = nodes.select("id").distinct()
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adjacency = (
        both.filter(F.col("src") != F.col("dst"))
        .unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst")))
        .distinct()
        .checkpoint()
    )

    def step(labels: DataFrame) -> DataFrame:
        offered = adjacency.join(labels.withColumnRenamed("id", "src"), "src")
        return offered.groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("label"))

    labels = ids.select("id", F.col("id").alias("label")).checkpoint()
    done = 0
    while done < max_iterations:
        current = labels
        for _ in range(CC_STEPS_PER_JOB - 1):
            current = step(current)
        before_last = current.checkpoint()
        last = step(before_last).checkpoint()
        done += CC_STEPS_PER_JOB
        changed = last.join(before_last.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).count()
        labels = last
        if changed == 0:
            return labels
    raise RuntimeError(f"components still change after {done} steps; raise max_iterations")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 10_000,
) -> DataFrame:
    """PageRank with weighted edges and uniform redistribution of dangling mass.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``.  The
    ranks solve ``r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / out(u) + D / N)``
    with ``D`` the rank held by nodes without out-edges; they sum to 1.

    Because teleport and dangling mass are both spread uniformly, ``r`` is
    the normalised solution of ``x = (1 - d) / N + d * M^T x`` with the
    dangling columns left empty, so each iteration is one join and one
    aggregation with no global term.  Iterations run in groups planned
    together; after each group the newest vector is checkpointed and the
    L1 change of the normalised vectors of its last step is measured.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        .join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
        .checkpoint()
    )
    ids = nodes.select("id").distinct().checkpoint()
    teleport = F.lit((1 - damping) / n)

    def step(current: DataFrame) -> DataFrame:
        flow = links.join(current.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("x") * F.col("share")).alias("flow")
        )
        return ids.join(flow, "id", "left").select(
            "id", (teleport + F.lit(damping) * F.coalesce(F.col("flow"), F.lit(0.0))).alias("x")
        )

    def normalised(x: DataFrame) -> DataFrame:
        return x.select("id", (F.col("x") / x.select(F.sum("x")).scalar()).alias("rank"))

    x = ids.select("id", F.lit(1.0 / n).alias("x")).checkpoint()
    done = 0
    while done < max_iterations:
        current = x
        for _ in range(STEPS_PER_JOB - 1):
            current = step(current)
        before_last = current.checkpoint()
        last = step(before_last).checkpoint()
        done += STEPS_PER_JOB
        delta = (
            normalised(last).join(normalised(before_last).withColumnRenamed("rank", "old"), "id")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        x = last
        if delta < tolerance:
            return normalised(x)
    raise RuntimeError(f"ranks still change by {delta} after {done} iterations; raise max_iterations or tolerance")
