"""Operators for preparing text corpora: filtering, labelling, deduplication, masking and packing."""
