"""Detect same-day cycles of one amount through three accounts, which inflate turnover with no net movement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.network.edges import both_ways, transfers
from daybook.operators.skew import SkewedFacts
from daybook.sizing import spread
from daybook.sources.scratch import stage

_DATE_AMOUNT_KEY = ["oper_date", "amount"]


def find_posting_cycles(postings: DataFrame) -> DataFrame:
    """Return one row per cycle, starting at its lowest account key, with its number of complete ``rounds``.

    Only accounts that both receive and pay the same amount on a day can be in a cycle, which filters
    out nearly all postings. Each cycle is then searched for only from its lowest-degree account. This
    avoids pairing postings through a hub and bounds the work at O(postings^1.5), which is also the
    worst-case number of cycles.
    """
    payments = transfers(postings).filter("amount > 0")
    posting_count = postings.count()
    # Nearly every leg has a unique grouping key, so map-side aggregation would only waste memory in the scan stage.
    intermediaries = stage(
        spread(
            both_ways(payments, "payer", "payee", *_DATE_AMOUNT_KEY),
            2 * posting_count,
            *_DATE_AMOUNT_KEY,
            "account_rk",
        )
        .groupBy(*_DATE_AMOUNT_KEY, "account_rk")
        .agg(F.expr("count(1) AS degree"), F.expr("count_if(outgoing) AS paying"))
        .filter("paying > 0 AND paying < degree")
    )
    candidates = payments
    for endpoint in ("payer", "payee"):
        degrees = intermediaries.frame.selectExpr(
            *_DATE_AMOUNT_KEY,
            f"account_rk AS {endpoint}",
            f"degree AS {endpoint}_degree",
        )
        candidates = SkewedFacts(
            candidates,
            [*_DATE_AMOUNT_KEY, endpoint],
            source=payments,
            rows=posting_count,
        ).join(degrees, intermediaries.rows, "inner")
    degree_ascending = F.expr("(payer_degree, payer) < (payee_degree, payee) AS uphill")
    edges = stage(
        candidates.groupBy(
            *_DATE_AMOUNT_KEY, "payer", "payee", degree_ascending
        ).count()
    )

    in_edges = edges.frame.filter("NOT uphill").selectExpr(
        *_DATE_AMOUNT_KEY, "payer AS a", "payee AS b", "count AS a_to_b"
    )
    out_edges = edges.frame.filter("uphill").selectExpr(
        *_DATE_AMOUNT_KEY, "payer AS b", "payee AS c", "count AS b_to_c"
    )
    closing_edges = edges.frame.selectExpr(
        *_DATE_AMOUNT_KEY, "payer AS c", "payee AS a", "count AS c_to_a"
    )
    two_hop_paths = in_edges.join(out_edges, [*_DATE_AMOUNT_KEY, "b"]).filter("a <> c")
    return (
        SkewedFacts(two_hop_paths, [*_DATE_AMOUNT_KEY, "c", "a"])
        .join(closing_edges, edges.rows, "inner")
        .withColumn(
            "circle", F.expr("least(array(a, b, c), array(b, c, a), array(c, a, b))")
        )
        .selectExpr(
            *_DATE_AMOUNT_KEY,
            "circle[0] AS first_rk",
            "circle[1] AS second_rk",
            "circle[2] AS third_rk",
            "least(a_to_b, b_to_c, c_to_a) AS rounds",
        )
    )
