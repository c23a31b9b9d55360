"""Temporal reachability: trace funds forward in time from a set of source accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.network.edges import transfers
from daybook.operators.merge import union_by_name
from daybook.operators.skew import SkewedFacts, CachedFacts
from daybook.sources.scratch import StagedResult, stage

# Arrival day for source accounts, earlier than any posting. Expressed in days since 1970-01-01.
_MIN_DAY_SENTINEL = -(2**31) + 1

# The graph is pruned before this step, and again each time the step count doubles.
_FIRST_PRUNING_STEP = 4


def find_unknown_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts that are referenced by postings but have no row in the account dimension."""
    referenced = postings.selectExpr(
        "explode(array(credit_account_rk, debet_account_rk)) AS account_rk"
    ).distinct()
    return referenced.join(
        accounts.select("account_rk").distinct(), "account_rk", "left_anti"
    )


def trace_funds(postings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the accounts reachable from ``sources``, with ``first_reached`` and ``fewest_steps``.

    A path follows postings with positive amounts and non-decreasing dates. An earlier arrival never
    rules out an onward edge, so the state needs only one date per account: after k iterations, its
    earliest arrival within k steps. Only accounts whose date just improved are expanded, and edges that
    can no longer improve a date are pruned periodically, which keeps long, narrow paths cheap.
    """
    payments = (
        transfers(postings)
        .filter("amount > 0")
        .selectExpr("payer", "payee", "unix_date(oper_date) AS day")
    )
    edges = stage(payments.distinct()).frame
    state = stage(
        sources.distinct().selectExpr(
            "account_rk",
            f"{_MIN_DAY_SENTINEL} AS reached",
            "0 AS fewest_steps",
            "true AS improved",
        ),
        improved=F.count("*"),
    )
    finalized = []
    step = 1
    next_pruning_step = _FIRST_PRUNING_STEP
    while state.metrics["improved"]:
        if step == next_pruning_step:
            edges, state, newly_finalized = _prune_graph(edges, state)
            finalized.append(newly_finalized)
            next_pruning_step *= 2
        with CachedFacts(edges, ["payer"]) as graph:
            while state.metrics["improved"] and step < next_pruning_step:
                state, step = _advance_frontier(graph, state, step), step + 1
    return (
        union_by_name([*finalized, state.frame])
        .filter("fewest_steps > 0")
        .selectExpr(
            "account_rk",
            "date_from_unix_date(reached) AS first_reached",
            "fewest_steps",
        )
    )


def _advance_frontier(
    graph: SkewedFacts, state: StagedResult, step: int
) -> StagedResult:
    """Expand one step from the accounts whose arrival date just improved, and return the new state."""
    frontier = state.frame.filter("improved").selectExpr(
        "account_rk AS payer", "reached"
    )
    traversed_edges = graph.join(
        frontier, state.metrics["improved"], "inner", where=F.expr("day >= reached")
    )
    candidates = traversed_edges.selectExpr(
        "payee AS account_rk", "day AS offered", f"{step} AS fewest_steps"
    )
    merged = (
        union_by_name([candidates, state.frame])
        .groupBy("account_rk")
        .agg(
            F.expr("least(min(reached), min(offered)) AS reached"),
            F.expr("min(fewest_steps) AS fewest_steps"),
            F.expr(
                "min(reached) IS NULL OR (min(offered) < min(reached)) IS TRUE AS improved"
            ),
        )
    )
    return stage(merged, improved=F.expr("count_if(improved)"))


def _prune_graph(
    edges: DataFrame, state: StagedResult
) -> tuple[DataFrame, StagedResult, DataFrame]:
    """Return the edges that can still improve a payee's arrival date, the active accounts, and the finalised ones."""
    arrivals = state.frame.selectExpr("account_rk AS payee", "reached")
    active_edges = stage(
        SkewedFacts(edges, ["payee"]).join(
            arrivals, state.rows, "left_anti", where=F.expr("day >= reached")
        )
    )
    active_payees = active_edges.frame.selectExpr(
        "payee AS account_rk", "true AS open"
    ).distinct()
    flagged_state = stage(
        state.frame.join(active_payees, "account_rk", "left").withColumn(
            "open", F.expr("improved OR open IS TRUE")
        )
    ).frame
    active_state = stage(
        flagged_state.filter("open").drop("open"), improved=F.expr("count_if(improved)")
    )
    return (
        active_edges.frame,
        active_state,
        flagged_state.filter("NOT open").drop("open"),
    )
