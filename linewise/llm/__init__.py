"""Preparation of text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame:
``mixing``, ``langid``, ``tokens``, ``neardup``, ``contamination``, ``secrets``,
``pages``, ``toxicity``, ``quality``, ``repeats``, ``runs``, ``dialogues`` and ``sites``.  ``jobs`` applies them to a
folder of tables.
"""
