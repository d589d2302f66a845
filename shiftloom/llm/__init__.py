"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless otherwise noted:

- Null text is treated as an empty string, and rows with a null ``doc_id`` are dropped.
- Every other row produces its own result, including duplicate rows.
- Additional columns, regardless of name, are ignored or passed through unchanged.
- Empty input produces an empty result, and text is never truncated.
- Words, shingles and lines are identified by 64-bit hashes.

The rest of shiftloom does not depend on this package.
"""
