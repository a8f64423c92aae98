"""Preparation of text corpora for language-model training: cleaning, filtering, joining, scoring and packing."""
