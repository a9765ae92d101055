"""Preparing text for language-model training: scoring, filtering, deduplicating, mixing,
formatting and tokenising documents as Spark jobs.

Each module holds one operator on DataFrames; jobs.py applies them to stored tables.
Nothing outside this package imports it.
"""
