"""Graph algorithms over links ``(src, dst)`` between ``bigint`` nodes.

Each algorithm iterates joins and aggregations until convergence, regardless of graph size, with reliable
checkpoints between iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from areajoin.operators.groups import first_per_key
from areajoin.plans.joins import HotKeys, measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import target_partition_count

_PASSES_BY_VALUE = 3
_STEPS_PER_CHECKPOINT = 6


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions."""
    return links.select(
        inline(array(struct("src", "dst"), expr("struct(dst AS src, src AS dst)")))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's lowest node.

    Every node merges into the first of itself and its neighbours, until no links remain. The first iterations order
    nodes by value, which resolves stars and cliques immediately. Later ones order them by a reseeded hash, which
    shrinks any graph, including long chains, by a constant factor on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Both sides of each join are materialized, so adaptive query execution can
    split the skewed partitions of high-degree nodes.
    """
    remaining = measure(links.select("src", "dst"))
    merges: list[DataFrame] = []
    while remaining.count or not merges:
        num_partitions = target_partition_count(links.sparkSession, remaining.count)
        merges.append(
            materialize(
                _choose_merge_targets(remaining.rows, len(merges)).coalesce(
                    num_partitions
                )
            )
        )
        remaining = measure(
            _contract(remaining.rows, merges[-1]).coalesce(num_partitions)
        )

    components = merges[-1].withColumnRenamed("into", "component")
    for mapping in reversed(merges[:-1]):
        joined = mapping.join(
            components.withColumnRenamed("node", "into"), "into", "left"
        )
        components = joined.select(
            "node", coalesce("component", "into").alias("component")
        )
    if len(merges) > _PASSES_BY_VALUE:
        components = materialize(components)
        min_nodes = materialize(
            components.groupBy("component").agg(F.min("node").alias("lowest"))
        )
        components = components.join(min_nodes, "component").selectExpr(
            "node", "lowest AS component"
        )
    return materialize(components) if len(merges) > 1 else components


def _choose_merge_targets(links: DataFrame, iteration: int) -> DataFrame:
    sort_key = (
        col("into")
        if iteration < _PASSES_BY_VALUE
        else xxhash64(lit(iteration), "into")
    )
    candidates = add_reverse_links(links).select(
        col("src").alias("node"), explode(array("src", "dst")).alias("into")
    )
    return candidates.groupBy("node").agg(min_by("into", sort_key).alias("into"))


def _contract(links: DataFrame, mapping: DataFrame) -> DataFrame:
    for end in ("src", "dst"):
        links = (
            links.withColumnRenamed(end, "node")
            .join(mapping, "node")
            .drop("node")
            .withColumnRenamed("into", end)
        )
    return (
        links.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def propagate_labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node the ``label`` of the labelled node fewest ``hops`` away, breaking ties by the lowest label.

    ``nodes`` holds every ``node`` with its label or null. Labels propagate breadth-first from ``src`` to ``dst``,
    one hop per iteration and only from the current frontier. ``label`` and ``hops`` are null for unreachable nodes.
    """
    links = materialize(links.select("src", "dst"))
    nodes = materialize(nodes.select("node", "label"))
    visited = measure(nodes.filter("label IS NOT NULL").withColumn("hops", lit(0)))
    previous_count = 0
    hops = 0
    while visited.count > previous_count:
        frontier = visited.rows.filter(col("hops") == hops).withColumnRenamed(
            "node", "src"
        )
        messages = links.join(frontier, "src").selectExpr(
            "dst AS node", "label", "hops + 1 AS hops"
        )
        previous_count, hops = visited.count, hops + 1
        visited = measure(
            first_per_key(
                visited.rows.unionByName(messages), ["node"], ["hops", "label"]
            )
        )
    return nodes.select("node").join(visited.rows, "node", "left")


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with a relative error of at most ``tolerance``.

    Scores sum to 1, and a dangling node distributes its score evenly over all nodes. This is equivalent to
    solving ``score = 1 + damping * inflow`` and normalizing the result, which avoids a global sum per iteration.
    In that form, the largest score increase in an iteration bounds every node's relative error.
    """
    links = materialize(links.select("src", "dst", "weight"))
    out_weights = links.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = size_aware_join(links, out_weights, ["src"]).selectExpr(
        "src", "dst", "weight / outflow AS share"
    )
    nodes = links.select(explode(array("src", "dst")).alias("src")).distinct()
    # A zero-weight self-loop keeps every node in the result and makes its previous score available.
    transitions = measure(
        transitions.union(nodes.selectExpr("src", "src AS dst", "0D AS share"))
    )
    hubs = (
        None if transitions.fits_broadcast else HotKeys.among(transitions.rows, ["src"])
    )
    new_score = (1 + damping * F.sum(col("share") * col("score"))).alias("score")
    previous_score = F.max(when(col("src") == col("dst"), col("score"))).alias("before")

    scores = nodes.withColumn("score", lit(1.0))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            contribs = (
                scores.join(broadcast(transitions.rows), "src")
                if hubs is None
                else hubs.join(transitions.rows, scores)
            )
            scores = (
                contribs.groupBy("dst")
                .agg(new_score, previous_score)
                .withColumnRenamed("dst", "src")
            )
        checkpoint = measure(
            scores, gain=F.max(expr("score - before")), total=F.sum("score")
        )
        scores = checkpoint.rows.drop("before")
        if (checkpoint.stats.gain or 0) <= tolerance:
            return scores.select(
                col("src").alias("node"),
                (col("score") / checkpoint.stats.total).alias("score"),
            )
