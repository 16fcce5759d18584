"""Prepare text corpora for language-model training: filter, deduplicate, mix, tokenize and shard.

Operators take a DataFrame and the names of their input columns. Unless documented otherwise, they preserve all input
rows and pass other columns through unchanged. An output column replaces an input column of the same name.
"""
