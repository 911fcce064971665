"""Preparation of text corpora for language-model training, on documents of any number."""
