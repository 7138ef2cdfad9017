"""Graph algorithms as iterative joins. State is materialized between iterations, and hot keys are salted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit

from mentionlake.operators.skew import find_hot_keys, salted_join
from mentionlake.operators.unions import union_all
from mentionlake.scratch import materialize, materialize_and_measure

_STEPS_PER_WRITE = 5


def find_roots(forest: DataFrame) -> DataFrame:
    """Return `node, parent, root, depth`, given one `node, parent` row per non-root node.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, so a
    chain of length n takes about log2(n) iterations. The input must be acyclic.
    """
    paths = forest.selectExpr(
        "node", "parent", "parent AS root", "1 AS depth", "false AS done"
    )
    while True:
        paths, unresolved_count = materialize_and_measure(
            paths, expr("count_if(NOT done)")
        )
        if not unresolved_count:
            return paths.drop("done")
        unresolved = paths.filter("NOT done")
        ancestors = paths.selectExpr(
            "node AS root", "struct(root, depth, done) AS above"
        )
        hot_keys = find_hot_keys(unresolved, ["root"], unresolved_count)
        updated_paths = salted_join(
            unresolved, ancestors, ["root"], "left", hot_keys
        ).selectExpr(
            "node",
            "parent",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.done, true) AS done",
        )
        paths = paths.filter("done").union(updated_paths)


def _with_root(
    df: DataFrame, column: str, roots: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Add `<column>_root`; a node missing from `roots` is its own root."""
    root_lookup = roots.selectExpr(f"node AS {column}", f"root AS {column}_root")
    joined = salted_join(df, root_lookup, [column], "left", hot_keys)
    return joined.withColumn(f"{column}_root", coalesce(f"{column}_root", column))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given undirected edges `a, b`.

    Each iteration contracts every node into its smallest neighbour, if smaller than itself, and relabels
    the edges to connect the merged groups. The graph shrinks by at least half every two iterations.
    """
    labels, node_count = materialize_and_measure(
        edges.selectExpr("explode(array(a, b)) AS node").distinct(), count("*")
    )
    labels = labels.selectExpr("node", "node AS component")
    while True:
        edges = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, edge_count = materialize_and_measure(edges.distinct(), count("*"))
        if not edge_count:
            return labels
        roots = find_roots(
            edges.groupBy(expr("a AS node")).agg(expr("min(b) AS parent"))
        )
        labels = _with_root(
            labels, "component", roots, find_hot_keys(labels, ["component"], node_count)
        )
        labels = materialize(labels.selectExpr("node", "component_root AS component"))
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = _with_root(
                relabelled,
                endpoint,
                roots,
                find_hot_keys(edges, [endpoint], edge_count),
            )
        edges = relabelled.selectExpr("a_root AS a", "b_root AS b")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `in_degree` and PageRank `rank` of each `node`, given distinct edges `source, target`.

    Ranks are initialized uniformly, and dangling nodes distribute their rank across all nodes.

    Each iteration gives all nodes the same base rank and propagates the rest along the edges. The rank
    is therefore a weighted sum of `reach` after 0, 1, 2, ... steps, where each node starts with a reach of 1.
    No global aggregate is needed between steps, so several run in one plan that shuffles the edges
    once. The weights are derived from the per-step totals, because the ranks always sum to 1.
    """
    edges, edge_count = materialize_and_measure(edges, count("*"))
    hot_keys = find_hot_keys(edges, ["source"], edge_count)
    source_weights = edges.groupBy("source").agg(
        expr(f"{damping}D / count(*) AS share")
    )
    weighted_edges = materialize(
        salted_join(edges, source_weights, ["source"], hot=hot_keys)
    )
    endpoints = weighted_edges.selectExpr(
        "stack(2, source, 0L, target, 1L) AS (node, in_degree)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(expr("sum(in_degree) AS in_degree"))
    )

    current_reach = nodes.selectExpr("node", "1D AS reach", "0 AS step")
    materialized, pending = [current_reach], []
    for step in range(1, iterations + 1):
        source_reach = current_reach.selectExpr("node AS source", "reach")
        current_reach = (
            salted_join(weighted_edges, source_reach, ["source"], hot=hot_keys)
            .groupBy(expr("target AS node"))
            .agg(expr("sum(reach * share) AS reach"), expr(f"{step} AS step"))
            .filter("node IS NOT NULL")
        )
        pending.append(current_reach)
        if len(pending) == _STEPS_PER_WRITE or step == iterations:
            materialized.append(materialize(union_all(*pending)))
            current_reach = materialized[-1].filter(f"step = {step}")
            pending = []
    reach_by_step = union_all(*materialized)

    step_totals = dict(reach_by_step.groupBy("step").sum("reach").collect())
    base_ranks: list[float] = []
    for iteration in range(iterations + 1):
        propagated_mass = sum(
            base_ranks[iteration - k] * step_totals.get(k, 0.0)
            for k in range(1, iteration + 1)
        )
        base_ranks.append((1 - propagated_mass) / step_totals.get(0, 1.0))
    step_weight = get(lit(base_ranks[::-1]), "step")
    ranks = reach_by_step.groupBy("node").agg(
        F.sum(step_weight * col("reach")).alias("rank")
    )
    return nodes.join(ranks, "node")
