"""Operators on DataFrames and catalog relations: writers, keyed writes, marks, loads, checks, sessions."""
