"""Test graph algorithms against brute-force implementations on synthetic graphs with hubs, chains and cycles."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from daybook.network.circles import find_posting_cycles
from daybook.network.groups import find_linked_groups
from daybook.network.rank import compute_flow_rank
from daybook.network.tracing import trace_funds, find_unknown_accounts
from daybook.sources.tables import ACCOUNTS, POSTINGS
from tests.support import to_multiset, frame, jan
from tests.worked_ledger import version


def pays(payer, payee, day=1, amount=5):
    return jan(day), payee, payer, amount, amount


def generate_network_postings(seed):
    """Generate postings for a sparse random graph with a hub, a long shuffled bidirectional chain and edge cases."""
    rng = random.Random(seed)
    chain = rng.sample(range(100, 200), 20)
    accounts = range(-5, 35)
    days = range(1, 9)
    amounts = [5, 5, 5, 0, -1, None]
    rows = [
        pays(*map(rng.choice, (accounts, accounts, days, amounts))) for _ in range(170)
    ]
    rows += [
        row
        for spoke in range(200, 240)
        for row in (pays(0, spoke, 6), pays(spoke, 0, 7))
    ]
    rows += [
        row
        for src, dst in zip(chain, chain[1:])
        for row in (pays(src, dst, 3), pays(dst, src, 4))
    ]
    # The last account in the chain is also reachable in one hop, but only on a later date.
    return [
        *rows,
        pays(-5, chain[0], 2),
        pays(-5, chain[-1], 8),
        pays(50, 50),
        pays(3, 2**62),
        pays(3, 2**62),
    ]


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def test_linked_groups_match_connected_components_of_reciprocal_edges(session):
    rows = generate_network_postings(1)
    edges = {(payer, payee) for _, payee, payer, _, _ in rows if payer != payee}
    neighbours = defaultdict(set)
    for payer, payee in edges & {(payee, payer) for payer, payee in edges}:
        neighbours[payer].add(payee)

    def find_component(account):
        component = {account}
        while (
            expanded := component.union(*(neighbours[member] for member in component))
        ) != component:
            component = expanded
        return component

    expected_rows = [
        (
            account,
            min(find_component(account)),
            len(find_component(account)),
            len(neighbours[account]),
        )
        for account in neighbours
    ]
    assert to_multiset(
        find_linked_groups(frame(session, POSTINGS, rows))
    ) == to_multiset(expected_rows)


def test_flow_rank_matches_reference_pagerank(session):
    rows = generate_network_postings(2)
    edges = [(payer, payee) for _, payee, payer, _, _ in rows if payer != payee]
    accounts = {account for edge in edges for account in edge}
    out_degree = Counter(payer for payer, _ in edges)
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contributions = dict.fromkeys(
            accounts,
            sum(scores[sink] for sink in accounts - set(out_degree)) / len(accounts),
        )
        for payer, payee in edges:
            contributions[payee] += scores[payer] / out_degree[payer]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }
    assert dict(
        compute_flow_rank(frame(session, POSTINGS, rows)).collect()
    ) == pytest.approx(scores, rel=1e-11)


def test_trace_funds_matches_breadth_first_search(session):
    rows = generate_network_postings(3)
    unknown_accounts = {-5, 7, 50}
    edges = [
        (payer, payee, day)
        for day, payee, payer, _, amount in rows
        if payer != payee and (amount or 0) > 0
    ]
    # Breadth-first search over (account, arrival date) pairs.
    distances, frontier, hops = (
        {},
        {(source, date.min) for source in unknown_accounts},
        0,
    )
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            (payee, day)
            for node, arrival_date in frontier
            for payer, payee, day in edges
            if payer == node and day >= arrival_date
        }
        frontier, hops = frontier - set(distances), hops + 1
    arrivals_by_account = defaultdict(list)
    for (account, day), hops in distances.items():
        arrivals_by_account[account].append((day, hops))
    expected_rows = [
        (account, *map(min, zip(*arrivals)))
        for account, arrivals in arrivals_by_account.items()
        if account not in unknown_accounts
    ]

    known_accounts = {
        account for row in rows for account in row[1:3]
    } - unknown_accounts
    # An account counts as known even if its only version has an empty validity interval.
    accounts_df = frame(
        session,
        ACCOUNTS,
        [version(account, jan(2), jan(1), "A", 1) for account in known_accounts],
    )
    postings_df = frame(session, POSTINGS, rows)
    assert to_multiset(
        trace_funds(postings_df, find_unknown_accounts(postings_df, accounts_df))
    ) == to_multiset(expected_rows)


def test_finds_cycles_through_hub(spark):
    hub_edges = [
        row for spoke in range(10, 400) for row in (pays(5, spoke), pays(spoke, 5))
    ]
    cross_edges = [
        pays(10, 11),
        pays(11, 10),
        pays(12, 13, day=2),
        pays(14, 15, amount=6),
    ]
    repeated_cycle = [pays(3, 1), pays(1, 2), pays(2, 3)] * 2 + [pays(2, 3)]
    expected_rows = [
        (jan(1), 5, 5, 10, 11, 1),
        (jan(1), 5, 5, 11, 10, 1),
        (jan(1), 5, 1, 2, 3, 2),
    ]
    assert to_multiset(
        find_posting_cycles(
            frame(spark, POSTINGS, hub_edges + cross_edges + repeated_cycle)
        )
    ) == to_multiset(expected_rows)
