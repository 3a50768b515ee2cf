"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Unless documented otherwise, operators take a DataFrame of documents and return the same rows with
additional columns. Output columns replace input columns of the same name; all others pass through.
Null text is treated as empty, duplicate rows get identical results, and empty input produces empty
output.
"""
