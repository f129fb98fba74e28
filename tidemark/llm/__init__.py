"""Operators for preparing language-model training data.

Deduplication, decontamination, filtering, tokenizing, archiving and mixing of
documents. Each module holds one operator as a function from DataFrames to a
DataFrame; ``jobs`` applies them to a folder of tables.
"""
