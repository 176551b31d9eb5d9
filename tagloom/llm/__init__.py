"""Text preprocessing for language model training: filtering, scoring, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise, a
*word* is a run of characters other than ASCII whitespace, and a *line* ends at a line feed. Additional columns may
have any name, but an input column with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""
