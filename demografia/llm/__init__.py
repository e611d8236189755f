"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or pages); the
operators share only the helpers in ``common``. Nothing else in the package
depends on this subpackage.
"""
