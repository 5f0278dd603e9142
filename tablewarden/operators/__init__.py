"""Reusable table operators, each a function of DataFrames."""
