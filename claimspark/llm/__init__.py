"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row. Null and duplicate IDs are allowed, and a duplicate row
  counts as another occurrence of its text.
- Other columns never affect the result. Where they pass through, an output column overwrites an
  input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
