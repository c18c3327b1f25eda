"""Text corpus preprocessing for language-model training: filtering, deduplication and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is always treated as empty, and empty input produces empty output. An operator that adds a column
overwrites any existing column of that name and leaves all other columns unchanged.
"""
