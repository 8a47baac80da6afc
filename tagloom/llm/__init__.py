"""Preparing text corpora for training: sharding, filtering, deduplication,
decontamination, pseudonyms, extraction, archives and tokens.

Nothing else in tagloom depends on this package.
"""
