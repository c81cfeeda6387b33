"""Preparation of training text for language models: scoring, filtering, deduplication, mixing.

Every operator takes a DataFrame of documents and returns a DataFrame; `queries`
holds one job per operator over a folder of tables.
"""
