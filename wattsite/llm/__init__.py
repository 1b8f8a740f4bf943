"""Prepare a text corpus for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Other
columns are never read, so they cannot cause name collisions. Nothing else in the library
depends on this subpackage.
"""
