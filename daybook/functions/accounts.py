"""Constants and column expressions for account attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid char_type values. Both are Cyrillic (U+0410, U+041F); a Latin A matches neither.
ASSET = "А"
LIABILITY = "П"

# The currency_code of the rouble.
HOME_CURRENCY = "810"

LEDGER_DIGITS = 5


def is_asset(char_type: str = "char_type") -> Column:
    """Return whether the account is an asset, whose balance increases with debits."""
    return F.expr(f"{char_type} = '{ASSET}'")


def is_liability(char_type: str = "char_type") -> Column:
    """Return whether the account is a liability, whose balance increases with credits."""
    return F.expr(f"{char_type} = '{LIABILITY}'")


def has_known_type(char_type: str = "char_type") -> Column:
    """Return whether the account is an asset or a liability. Other accounts have no balance."""
    return F.expr(f"{char_type} IN ('{ASSET}', '{LIABILITY}')")


def balance_change(net_debit: Column, char_type: str = "char_type") -> Column:
    """Return the balance change for a net debit (debits minus credits), or null for an unknown account type."""
    return F.when(is_asset(char_type), net_debit).when(
        is_liability(char_type), -net_debit
    )


def extract_ledger_account(account_number: str = "account_number") -> Column:
    """Extract the ledger account prefix from an account number."""
    return F.substring(account_number, 1, LEDGER_DIGITS)
