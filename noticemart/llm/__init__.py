"""Text corpus preparation for language model training: archiving, filtering, deduplication, mixing and packing.

Documents are rows with an integer `doc_id` and a `text` column. `jobs` applies each operator to stored tables.
"""
