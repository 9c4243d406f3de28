"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text`` column. Texts are read in full, without truncation.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Extra columns are ignored regardless of their names. Filters pass them through unchanged.
"""
