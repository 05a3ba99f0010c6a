"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame in, a DataFrame
out) and the job that applies it to a whole landed table.  Nothing outside this package
imports it.
"""
