"""Operators for preparing text corpora: filtering, deduplication, decontamination, counting, mixing."""
