"""Preparing text corpora for language-model training: cleaning, de-duplication, counting, packing and storage."""
