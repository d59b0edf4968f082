"""Operators that prepare a text corpus for training a language model.

Every operator takes *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise, it handles edge cases as follows.

* Each row is a separate document and produces one output row. Repeated rows count as duplicates.
  A duplicate or null ``doc_id`` is passed through unchanged; where order matters, nulls sort last.
* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Each text is processed in full. Memory use scales with the longest text, not the table size.
* Empty input produces an empty result with the usual schema.
* No other columns are read, so their names cannot collide with output columns. Functions that
  filter or rewrite documents pass such columns through unchanged.
"""
