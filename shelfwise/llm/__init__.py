"""Corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

Each module implements one DataFrame operator, and ``jobs`` applies them to a directory of tables. Code
that runs in Python workers lives in ``tasks``. Nothing else in the library depends on this package.
"""
