"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with `doc_id` and `text` columns and follows these conventions unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 is decoded as U+FFFD. Input text is never truncated.
- Each input row is a separate document with its own result, even if it is a duplicate or its `doc_id` is null.
- Other columns are ignored, regardless of name. Filters and redaction pass them through.
- Empty input produces an empty result.
"""
