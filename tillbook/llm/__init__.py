"""Preparing text corpora for training language models: cleaning, deduplication, mixing, tokenising and search.

Each operator is a module that takes and returns DataFrames. :mod:`tillbook.llm.jobs` applies them to the tables in
a data folder. The rest of the library does not depend on this package.
"""
