"""Connected components and PageRank implemented with joins and aggregations.

Adjacency lists are never collected into a single row, and every pass is materialized to shared storage, so
losing an executor requires recomputing at most one pass.
"""

from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_summary
from tallymill.scratch import materialize, temporary_folder

# Out-degree above which a node is too large for one task and needs a skew-aware join.
HUB_LINKS = 1_000_000

# The power iteration steps in one PageRank pass, and the SQL expression for each step's delta.
_STEPS = range(10)
_DELTA_EXPRS = [f"(x{step + 1} - x{step})" for step in _STEPS]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return (
        join_summary(edges, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    edges_with_min = join_summary(edges, min_neighbours, "high")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(other < node)").alias("unsettled"))
    )
    return degrees.filter("unsettled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given a two-column edge list without self-loops.

    Uses the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The number of passes grows logarithmically, rather than linearly, with path length.
    """
    with temporary_folder(links.sparkSession, "components") as work_dir:
        edges = links.select(
            F.greatest(*links.columns).alias("high"),
            F.least(*links.columns).alias("low"),
        )
        while True:
            edges = materialize(_small_star(_large_star(edges)), work_dir)
            if _is_star_forest(edges):
                return materialize(
                    edges.selectExpr(
                        "explode(array(high, low)) AS node", "low AS component"
                    ).distinct()
                )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, has_hub: bool
) -> DataFrame:
    """Compute iterates x0 to xN from the x0 in ``scores``. Each step takes one shuffle, or two if there is a hub."""
    join = join_summary if has_hub else DataFrame.join
    target = F.col("target").alias("node")
    previous_iterates = []
    for step in _STEPS:
        previous_iterates.append(F.expr(f"sum(IF(is_self, x{step}, NULL)) AS x{step}"))
        next_iterate = F.expr(f"1 + sum(share * x{step}) AS x{step + 1}")
        scores = (
            join(transitions, scores, "node")
            .groupBy(target)
            .agg(*previous_iterates, next_iterate)
        )
    return scores


def _weighted_delta_expr(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * {delta}"
        for weight, delta in zip(weights.tolist(), _DELTA_EXPRS)
    )


def _extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the L2 norm of the weighted sum of deltas."""
    rows, columns = np.tril_indices(len(_STEPS))
    products = (
        f"zeroifnull(sum({_DELTA_EXPRS[row]} * {_DELTA_EXPRS[column]}))"
        for row, column in zip(rows, columns)
    )
    gram = np.zeros((len(_STEPS), len(_STEPS)))
    gram[rows, columns] = gram[columns, rows] = iterates.selectExpr(*products).first()
    # Successive deltas are nearly collinear, so the system is scaled and slightly regularized.
    scale = 1 / np.maximum(np.sqrt(gram.diagonal()), 1e-100)
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-14 * np.eye(len(_STEPS)), scale
    )
    return weights / weights.sum()


def _extrapolate_scores(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return x0 for the next pass and the maximum residual of any node, relative to its score.

    Uses the better of the last iterate and the extrapolation, so a pass never does worse than plain power iteration.
    """
    candidates = (np.eye(len(_STEPS))[-1], _extrapolation_weights(iterates))
    residuals = (f"abs({_weighted_delta_expr(weights)})" for weights in candidates)
    score = f"greatest(abs(x{len(_STEPS)}), 1)"
    norms = iterates.selectExpr(
        *(
            f"array(zeroifnull(sum({residual})), zeroifnull(max({residual} / {score})))"
            for residual in residuals
        )
    )
    (_, max_residual), weights = min(zip(norms.first(), candidates), key=itemgetter(0))
    weight_suffix_sums = np.cumsum(weights[::-1])[::-1]
    return (
        iterates.selectExpr(
            "node", f"x0 + {_weighted_delta_expr(weight_suffix_sums)} AS x0"
        ),
        max_residual,
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``in_links``, ``out_links`` and ``score`` per node from distinct ``node`` and ``source``, ``target`` rows.

    Scores sum to 1, each with a relative error within about ``tolerance``. Dangling nodes distribute their score
    across all nodes; this only rescales the solution of x = 1 + damping * inflow(x), so no global sum is needed
    between steps. Every few steps, reduced-rank extrapolation combines the iterates, removing the slowly
    decaying oscillations caused by closed cycles and saving most of the iterations.
    """
    endpoints = links.selectExpr(
        "inline(array(struct(source AS node, true AS out), struct(target AS node, false AS out)))"
    )
    degrees = (
        endpoints.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("count_if(NOT out)").alias("in_links"),
            F.expr("count_if(out)").alias("out_links"),
        )
    )
    with temporary_folder(nodes.sparkSession, "page-rank") as work_dir:
        degrees = materialize(degrees, work_dir)
        has_hub = not degrees.filter(F.col("out_links") > HUB_LINKS).isEmpty()
        out_edges = links.select(F.col("source").alias("node"), "target").join(
            degrees, "node"
        )
        # A zero-weight self-loop keeps each node and its earlier iterates in every step's result.
        transitions = materialize(
            out_edges.selectExpr(
                "node",
                "target",
                f"{damping!r}D / out_links AS share",
                "false AS is_self",
            ).union(degrees.selectExpr("node", "node", "0D", "true")),
            work_dir,
        )
        scores, residual = degrees.selectExpr("node", "1D AS x0"), np.inf
        while residual > tolerance:
            scores, residual = _extrapolate_scores(
                materialize(
                    _run_power_iterations(scores, transitions, has_hub), work_dir
                )
            )
        normalized_scores = scores.select(
            "node", (F.col("x0") / scores.agg(F.sum("x0")).scalar()).alias("score")
        )
        return materialize(degrees.join(normalized_scores, "node"))
