"""Preparing text corpora for language-model training: each module holds one operator."""
