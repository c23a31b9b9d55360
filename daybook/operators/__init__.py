"""Ledger calculations as ``DataFrame -> DataFrame`` transformations. They do not write to tables."""
