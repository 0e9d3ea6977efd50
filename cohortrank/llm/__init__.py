"""Operators for preparing text corpora: scoring, deduplication, decontamination and packing.

Each module holds one operator with its own interface and a thin job over the
`documents` table. All of them take a `documents`-like frame with the columns
`doc_id` and `text` and ignore any other column.
"""
