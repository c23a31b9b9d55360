"""Accounting reports. They accept marts as DataFrames, either stored or computed on the fly."""
