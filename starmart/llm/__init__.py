"""Text corpus preparation for LLM training: filtering, deduplication, redaction and sequence packing.

Each operator documents its required columns, usually ``doc_id`` and ``text``. Operators that add columns
pass the other columns through and overwrite any with the same name; the rest ignore extra columns.
Nothing else in the library depends on this package.
"""
