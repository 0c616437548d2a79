"""Reusable transformations on DataFrames and graphs."""
