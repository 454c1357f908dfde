"""Operators that prepare a text corpus for language model training.

All operators take a DataFrame with at least ``doc_id`` and ``text`` and handle edge cases alike:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A document is a (``doc_id``, text) pair, keyed in results by ``doc_id`` and ``text_hash``. Rows
  with the same key are redeliveries of one document, not separate duplicate documents.
  Different texts with the same id, or with a null id, are distinct documents.
- Extra columns are ignored regardless of their names. Functions that filter or rewrite documents
  pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
