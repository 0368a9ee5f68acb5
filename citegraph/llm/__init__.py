"""Text preprocessing for language model training: filtering, deduplication, scanning and tokenisation.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` is treated like any other id, and rows with duplicate ids are each evaluated on their own text;
- empty input produces an empty result with the usual schema;
- extra columns are never read, regardless of their names. Operators that add columns pass them through,
  overwriting only those with the same name as an output column;
- offsets are zero-based code point indices, and end offsets are exclusive.
"""
