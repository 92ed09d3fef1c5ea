"""Preparing text corpora for language-model training: scoring, filtering, mixing and encoding documents."""
