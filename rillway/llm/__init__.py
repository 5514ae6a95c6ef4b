"""LLM training data preparation: deduplication, filtering, scanning, mixing, tokenization and search.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; both names are configurable.
Unless documented otherwise, null text is treated as empty, text is never truncated, empty input produces
empty output, and an output column overwrites any input column of the same name.
"""
