"""Preparing text corpora for language-model training: classifiers, filters, deduplication, tokenization and packing."""
