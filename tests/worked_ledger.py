"""A synthetic four-day ledger with hand-calculated expected marts."""

from __future__ import annotations

from datetime import date

from daybook import Period, Warehouse
from daybook.functions.accounts import ASSET, LIABILITY
from daybook.plans.setup import fill_empty_tables
from daybook.sources import tables
from tests.support import frame, jan

PERIOD = Period(jan(1), jan(4))
LONG_AGO = date(2017, 1, 1)
FAR_AHEAD = date(2050, 12, 31)


def version(account_rk, start_date, end_date, char_type, currency_rk):
    """Build an account version row in ledger account 10101 for assets or 20202 otherwise. Currency 1 is the rouble."""
    account_number = f"{10101 if char_type == ASSET else 20202}{account_rk:015d}"
    return (
        start_date,
        end_date,
        account_rk,
        account_number,
        char_type,
        currency_rk,
        "810" if currency_rk == 1 else "840",
    )


ACCOUNTS = [
    version(1, LONG_AGO, FAR_AHEAD, ASSET, 1),
    version(2, LONG_AGO, FAR_AHEAD, LIABILITY, 2),
    # Validity gap on January 2.
    version(3, LONG_AGO, jan(1), ASSET, 1),
    version(3, jan(3), FAR_AHEAD, ASSET, 1),
    # Invalid account type (a Latin "A") through January 2.
    version(4, LONG_AGO, jan(2), "A", 1),
    version(4, jan(3), FAR_AHEAD, ASSET, 1),
    # Changes from asset to liability with no validity gap.
    version(5, LONG_AGO, jan(2), ASSET, 3),
    version(5, jan(3), FAR_AHEAD, LIABILITY, 3),
    version(6, LONG_AGO, jan(2), LIABILITY, 4),
]

RATES = [
    (date(2017, 12, 1), jan(1), 2, 50, None),
    (jan(2), None, 2, 60, None),
    (LONG_AGO, None, 3, "0.5", None),
    (LONG_AGO, None, 4, None, None),
]

SNAPSHOTS = [
    (jan(-1), 1, 1, 999),
    (jan(0), 1, 1, 100),
    (jan(0), 2, 2, 10),
    (jan(0), 3, 2, 7),
    (jan(0), 4, None, 5),
    (jan(0), 6, 4, None),
]

POSTINGS = [
    (jan(1), 2, 1, 1, 50),
    (jan(1), 2, 1, 1, 50),
    (jan(2), 1, 2, 180, 3),
    (jan(2), 9, 3, 4, 4),
    (jan(2), 6, 5, None, "0.00000001"),
    (jan(4), 4, 5, 2, 4),
    (jan(4), 1, 1, 8, 8),
]

TURNOVER = [
    (jan(1), 1, 0, 0, 100, 100),
    (jan(1), 2, 2, 100, 0, 0),
    (jan(2), 1, 180, 180, 0, 0),
    (jan(2), 2, 0, 0, 3, 180),
    (jan(2), 3, 0, 0, 4, 4),
    (jan(2), 5, 0, 0, "0.00000001", "0.00000001"),
    (jan(2), 6, None, None, 0, 0),
    (jan(2), 9, 4, 4, 0, 0),
    (jan(4), 1, 8, 8, 8, 8),
    (jan(4), 4, 2, 2, 0, 0),
    (jan(4), 5, 0, 0, 4, 2),
]

_MIN_UNIT_BALANCE = ("0.00000001", "0.00000001")
_NULL_BALANCE = (None, None)

# Daily (balance, rouble balance) per account from December 31 to January 4. None means no row for that day.
_BALANCES_BY_ACCOUNT = {
    1: [(100, 100), (200, 200), (20, 20), (20, 20), (20, 20)],
    2: [(10, 500), (12, 600), (9, 420), (9, 420), (9, 420)],
    3: [(7, 350), (7, 350), None, (0, 0), (0, 0)],
    4: [(5, 5), _NULL_BALANCE, _NULL_BALANCE, (0, 0), (-2, -2)],
    5: [
        None,
        (0, 0),
        _MIN_UNIT_BALANCE,
        _MIN_UNIT_BALANCE,
        ("-3.99999999", "-1.99999999"),
    ],
    6: [_NULL_BALANCE, (0, 0), (0, 0), None, None],
}
BALANCES = [
    (jan(day), account, *amounts)
    for account, daily_balances in _BALANCES_BY_ACCOUNT.items()
    for day, amounts in enumerate(daily_balances)
    if amounts
]


def create_example_warehouse(
    spark, root, stored=(), postings=POSTINGS, rates=RATES
) -> Warehouse:
    """Create a warehouse with empty marts over this ledger. Input tables listed in ``stored`` are writable."""
    rows_by_table = {
        tables.POSTINGS: postings,
        tables.ACCOUNTS: ACCOUNTS,
        tables.RATES: rates,
        tables.SNAPSHOTS: SNAPSHOTS,
    }
    input_dfs = {
        table: frame(spark, table, rows) for table, rows in rows_by_table.items()
    }
    warehouse = Warehouse(
        spark,
        str(root),
        {table: input_dfs[table] for table in input_dfs if table not in stored},
    )
    fill_empty_tables(warehouse, {table: input_dfs[table] for table in stored})
    return warehouse
