"""Text corpus preparation for language-model training: filtering, deduplication, scoring, packing and sharding.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They select
the required columns first, so extra columns are ignored and cannot cause name collisions. Texts of any
length are read in full, and an empty input produces an empty result with the expected schema.
"""
