"""Account centrality in the posting graph, computed as PageRank weighted by posting count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.network.edges import both_ways, transfers
from daybook.operators.skew import CachedFacts
from daybook.sources.scratch import stage


def compute_flow_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each account's PageRank ``score`` after a fixed number of iterations. Scores sum to 1.

    In each iteration, an account splits its score evenly over its outgoing postings, or over all
    accounts if it has none. Score not propagated along a posting is distributed uniformly, so it is a
    single scalar, derived from a metric observed during the iteration's write to avoid a second pass.
    """
    edges = stage(transfers(postings).groupBy("payer", "payee").count()).frame
    accounts = stage(
        both_ways(edges, "payer", "payee", "count")
        .groupBy("account_rk")
        .agg(F.expr("sum(IF(outgoing, count, 0)) AS paid"), F.expr("0D AS received"))
    )
    num_accounts = max(accounts.rows, 1)
    state = accounts.frame
    score_expr = f"{1 / num_accounts!r}D"
    # Each iteration would broadcast its shares again, so the broadcast limit applies to the total across iterations.
    total_share_rows = num_accounts * iterations
    with CachedFacts(edges, ["payer"]) as graph:
        for _ in range(iterations if accounts.rows else 0):
            shares = state.filter("paid > 0").selectExpr(
                "account_rk AS payer", f"({score_expr}) / paid AS share"
            )
            contributions = graph.join(shares, total_share_rows, "inner").selectExpr(
                "payee", "0L", "count * share"
            )
            staged = stage(
                accounts.frame.union(contributions)
                .groupBy("account_rk")
                .agg(F.expr("sum(paid) AS paid"), F.expr("sum(received) AS received")),
                passed_on=F.sum("received"),
            )
            base_score = (1 - damping * staged.metrics["passed_on"]) / num_accounts
            state, score_expr = (
                staged.frame,
                f"{base_score!r}D + {damping!r}D * received",
            )
    return state.selectExpr("account_rk", f"{score_expr} AS score")
