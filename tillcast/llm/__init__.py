"""Prepare a text corpus for training language models: extract, filter, deduplicate, mix and tokenize.

The operators take a DataFrame with ``text`` and, for cross-document operations, an integer ``doc_id``.
They share these conventions:

- Each input row produces one output row, with its other columns unchanged, unless documented otherwise.
  An input column with the same name as an output column is overwritten.
- A **word** is a run of characters other than ASCII whitespace (space, tab, LF, VT, FF and CR).
- Rows with the same ``doc_id`` and text are duplicates of one document and get the same result.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in tillcast depends on this package.
"""
