"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``marlin.llm.jobs`` applies them
to the corpus tables. Nothing outside this sub-package imports it.
"""
