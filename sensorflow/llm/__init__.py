"""Preparing text for language-model training: cleaning, deduplication, scoring and mixing of documents.

Every operator takes and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
