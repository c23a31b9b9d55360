"""Generate a small synthetic test ledger that is much dirtier than real data.

Most validity intervals overlap or nest, one hot account has a very long history and a third of the postings,
one posting is duplicated many times, and the extract lines and log messages are deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from daybook.functions import log_text
from daybook.functions.accounts import ASSET, LIABILITY
from daybook.sources import tables
from daybook.sources.schema import Table
from tests.support import jan, write_table

HOT_ACCOUNT = 7
KNOWN_ACCOUNTS = range(-2, 24)
ALL_ACCOUNTS = range(-2, 27)
IDLE_ACCOUNTS = (50, 51, 52)
CURRENCIES = range(1, 6)
LOG_EVENTS = 500
AMOUNTS = [
    None,
    0,
    1,
    5,
    5,
    100,
    -3,
    "0.00000001",
    "12.34567891",
    "1999999999.99999999",
    "1999999999.99999998",
]
ACCOUNT_TYPES = [ASSET] * 5 + [LIABILITY] * 5 + ["A", "", " ", '"']
ACCOUNT_NUMBERS = ["10101810000000000001"] * 3 + [
    "20202840000000000002",
    "303",
    " 1010",
    "",
    'a;"b',
    "\\N",
    "x\r\ny",
    "00042x",
]
BAD_FIELDS = [
    *(
        "",
        " ",
        "  7 ",
        "-1",
        "+1",
        "1e3",
        "1,5",
        "1.",
        ".5",
        "0.123456789",
        "٤٢",
        "7\n",
        "\t7",
        "x" * 200,
        "😀",
    ),
    *(
        "9" * 15,
        "9" * 16,
        "9" * 19,
        "2018-02-30",
        "29.02.2018",
        "1899-12-31",
        "31.12.1899",
        "2018-1-05",
        "2018-01",
    ),
]
BAD_DATE_TEXTS = ["on_date=2018-02-30", "on_date=0000-01-01", " on_date=", ""]


def write_dirty_ledger(folder: Path, seed: int = 1) -> None:
    """Write all input tables to ``folder``."""
    for table, rows in _LedgerGenerator(seed).tables().items():
        write_table(folder, table, rows)


class _LedgerGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[Table, list[tuple]]:
        postings = [self.posting() for _ in range(900)]
        postings += [(jan(15), 3, HOT_ACCOUNT, 5, 5)] * 150 + [
            (jan(day), HOT_ACCOUNT, 3, 5, 5) for day in (2, 20)
        ] * 30
        # Transfer the same amount among a few accounts to create cycles.
        postings += [
            (jan(10), self.pick(range(4, 11)), self.pick(range(4, 11)), None, 100)
            for _ in range(50)
        ]
        # The idle accounts have a single version each and no postings in January.
        postings += [(jan(-3), 50, 1, 0, None), (jan(33), 1, 51, 5, 5)]
        accounts = [self.account() for _ in range(130)]
        accounts += [
            (jan(-400), date.max, account_id, ACCOUNT_NUMBERS[0], ASSET, 2, "840")
            for account_id in IDLE_ACCOUNTS
        ]
        accounts += [self.account(HOT_ACCOUNT, jan(day)) for day in range(-150, 40, 2)]
        rates = [self.rate() for _ in range(40)] + [
            self.rate(2, jan(day)) for day in range(-60, 30)
        ]
        messages = [
            (message_id, self.moment(), *self.holed(self.posting(), tables.POSTINGS))
            for message_id in range(120)
        ]
        messages.append((120, self.moment(), jan(15), 52, HOT_ACCOUNT, 5, 5))
        snapshots = [self.snapshot() for _ in range(120)] + [
            (jan(0), account_id, 2, -account_id) for account_id in IDLE_ACCOUNTS
        ]
        return {
            tables.POSTINGS: self.random.sample(postings, len(postings)),
            tables.ACCOUNTS: _deduplicate_by_key(tables.ACCOUNTS, accounts),
            tables.RATES: _deduplicate_by_key(tables.RATES, rates),
            tables.SNAPSHOTS: _deduplicate_by_key(tables.SNAPSHOTS, snapshots),
            tables.CURRENCIES: _deduplicate_by_key(
                tables.CURRENCIES, [self.currency() for _ in range(10)]
            ),
            tables.CHART_OF_ACCOUNTS: _deduplicate_by_key(
                tables.CHART_OF_ACCOUNTS, [self.chart_row() for _ in range(10)]
            ),
            tables.POSTING_FEED: messages
            + self.random.choices(messages, k=30)
            + messages[:1] * 60,
            tables.ACCOUNT_FEED: self.changes(self.account, accounts, tables.ACCOUNTS),
            tables.RATE_FEED: self.changes(self.rate, rates, tables.RATES),
            tables.EXTRACT_LINES: self.lines(),
            tables.RUN_LOG: self.log(),
        }

    def day(self) -> date:
        return jan(self.random.randint(-8, 36))

    def moment(self) -> datetime:
        # Some of these timestamps fall in New York's daylight saving time gap.
        base = self.pick(
            [
                datetime(2018, 1, 14, 23),
                datetime(2018, 3, 11, 1, 59, 50),
                datetime(2018, 3, 11, 2, 30),
            ]
        )
        return base + timedelta(
            microseconds=self.pick(
                [0, 0, 500, 1500, 30_000_000, 30_000_500, 7_200_000_000]
            )
        )

    def interval(self, start: date | None = None) -> tuple[date, date]:
        start = start or self.pick([self.day(), self.day(), jan(-400)])
        end_dates = [start + timedelta(days=days) for days in (-2, 0, 1, 4, 9, 20)]
        return start, self.pick([*end_dates, date(2050, 12, 31), date.max])

    def posting(self) -> tuple:
        amount = self.pick(AMOUNTS)
        day = self.pick(
            [self.day()] * 20 + [jan(1), jan(15), jan(-120), date(2028, 1, 15)]
        )
        debit_account = self.pick(
            [HOT_ACCOUNT, self.pick(ALL_ACCOUNTS), self.pick(ALL_ACCOUNTS)]
        )
        return (
            day,
            self.pick(ALL_ACCOUNTS),
            debit_account,
            self.pick([amount, amount, self.pick(AMOUNTS)]),
            amount,
        )

    def account(
        self, account_id: int | None = None, start: date | None = None
    ) -> tuple:
        return (
            *self.interval(start),
            account_id or self.pick([*KNOWN_ACCOUNTS, 40, 41]),
            self.pick(ACCOUNT_NUMBERS),
            self.pick(ACCOUNT_TYPES),
            self.pick(CURRENCIES),
            self.pick(["810", "810", "840", ""]),
        )

    def rate(self, currency_id: int | None = None, start: date | None = None) -> tuple:
        start, end = self.interval(start)
        rate = self.pick([None, 0, "0.5", "0.49999999", "57.12345678", 60])
        currency_id = currency_id or self.pick(CURRENCIES[1:])
        return (
            start,
            self.pick([end] * 9 + [None]),
            currency_id,
            rate,
            self.pick(["840", None]),
        )

    def snapshot(self) -> tuple:
        day = self.pick([jan(-7), jan(0), jan(0), jan(1), jan(9)])
        return (
            day,
            self.pick([*ALL_ACCOUNTS, 40, 41]),
            self.pick([*CURRENCIES, None]),
            self.pick(AMOUNTS),
        )

    def currency(self) -> tuple:
        start, end = self.interval()
        return (
            self.pick(CURRENCIES),
            start,
            self.pick([end, None]),
            self.pick(["810", "840", None]),
            self.pick("XYZ"),
        )

    def chart_row(self) -> tuple:
        start, end = self.interval()
        chapter = self.pick(["А", "Б", "", None])
        section = self.pick([1, 2, None])
        ledger_account = self.pick([10101, 20202, 303, 42])
        account_type = self.pick([ASSET, LIABILITY, None])
        end = self.pick([end, None])
        return (
            chapter,
            "имя",
            section,
            None,
            None,
            ledger_account // 100,
            None,
            ledger_account,
            None,
            account_type,
            start,
            end,
        )

    def holed(self, row: tuple, table: Table) -> tuple:
        """Return the row with some values randomly replaced by nulls or overlength strings."""
        return tuple(
            self.pick(
                [value] * 25
                + [None, "x" * (field.max_length + 1) if field.max_length else value]
            )
            for field, value in zip(table.fields, row, strict=True)
        )

    def changes(
        self, row_factory, existing_rows: list[tuple], table: Table
    ) -> list[tuple]:
        def make_change() -> tuple:
            new_row = row_factory()
            key_row = self.pick(
                [existing_rows[0], self.pick(existing_rows), row_factory()]
            )
            return tuple(
                key_row[index] if name in table.key else new_row[index]
                for index, name in enumerate(table.columns)
            )

        return [
            (change_id, self.moment(), *self.holed(make_change(), table))
            for change_id in self.random.sample(range(999), 60)
        ]

    def lines(self) -> list[tuple]:
        row_factories = {
            tables.POSTINGS: self.posting,
            tables.SNAPSHOTS: self.snapshot,
            tables.ACCOUNTS: self.account,
            tables.RATES: self.rate,
            tables.CURRENCIES: self.currency,
            tables.CHART_OF_ACCOUNTS: self.chart_row,
        }
        raw_lines = [("FT_POSTING_F", "2018-01-01;1;2;3;4"), ("", None)]
        for table, row_factory in row_factories.items():
            header = ";".join(table.columns)
            homoglyph_header = header.replace("k", "\N{KELVIN SIGN}")
            edge_cases = [
                header,
                f" {header.upper()} ",
                homoglyph_header,
                header + ";",
                None,
                "",
                "  ",
                ";",
            ]
            raw_lines += [
                (table.name, text)
                for text in edge_cases
                + [self.line(row_factory(), table) for _ in range(70)]
            ]
        return [
            (line_number, f"{target}.csv", target, text)
            for line_number, (target, text) in enumerate(raw_lines)
        ]

    def line(self, row: tuple, table: Table) -> str:
        def format_value(value) -> str:
            if isinstance(value, date):
                return value.strftime(self.pick(["%Y-%m-%d", "%d.%m.%Y"]))
            return "" if value is None else str(value)

        fields = [format_value(value) for value in row]
        for _ in range(self.pick([0, 1, 1, 2])):
            fields[self.random.randrange(len(fields))] = self.pick(BAD_FIELDS)
        if "9" * 15 in fields and table in (tables.POSTINGS, tables.SNAPSHOTS):
            # Keep the largest loadable amount out of January, where currency conversion would overflow.
            fields[0] = "2018-03-01"
        return ";".join(fields)

    def log(self) -> list[tuple]:
        processes = [log_text.TURNOVER_PROCESS, log_text.BALANCE_PROCESS] * 3 + [
            "seed_balance_2017_12_31",
            "load",
        ]

        def make_event(log_id: int) -> tuple:
            date_message = self.pick(
                [f"on_date={jan(self.pick(range(1, 9)))}"] * 12 + BAD_DATE_TEXTS
            )
            parent_id = self.pick(
                [self.random.randrange(LOG_EVENTS)] * 6
                + ["", "x; parent_log_id=5", "9" * 25, "007"]
            )
            child_message = (
                f"{date_message}; parent_log_id={parent_id}; sqlerrm=two\nlines"
            )
            started_at = self.pick(
                [self.moment()] * 3
                + [self.moment() + timedelta(seconds=log_id)] * 6
                + [None]
            )
            return (
                log_id,
                self.pick(processes),
                None,
                self.pick(["START"] * 4 + ["END"] * 3 + ["ERROR", "end"]),
                started_at,
                self.pick([self.moment()] * 9 + [None]),
                self.pick([log_id, None]),
                self.pick(
                    [date_message, child_message, child_message, child_message, None]
                ),
                self.moment(),
            )

        return [make_event(log_id) for log_id in range(LOG_EVENTS)]


def _deduplicate_by_key(table: Table, rows: list[tuple]) -> list[tuple]:
    """Return the last row for each key."""
    key_indices = [table.columns.index(name) for name in table.key]
    return list(
        {tuple(row[index] for index in key_indices): row for row in rows}.values()
    )
