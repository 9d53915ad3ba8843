"""Prepare LLM training data from a crawl: filtering, deduplication, scoring, mixing and tokenization.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
