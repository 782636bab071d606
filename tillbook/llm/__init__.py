"""Text preparation for language-model training: filter, deduplicate, score, mix and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They share
these conventions, and each documents any of its own:

- Null text is treated as an empty string. Texts are always read in full, so task memory scales
  with the longest one.
- A word is a sequence of characters other than ASCII whitespace.
- Other columns are ignored, regardless of name. Functions that return documents preserve them.
- Empty input produces an empty result with the usual schema.
"""
