"""Operators for preparing text corpora: formatting, labelling, deduplication, mixing, tokenising and search.

Each module holds one operator over DataFrames; ``jobs`` runs them over a folder of tables.
"""
