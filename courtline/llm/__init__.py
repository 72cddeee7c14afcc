"""Preparation of text for language-model training: filtering, deduplication, tokens, packing.

Every operator takes DataFrames and returns DataFrames. The `run_*` functions
read the `documents` table (and `labels` where a model is fitted) from a
folder and apply one operator to all of it.
"""
