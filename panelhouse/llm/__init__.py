"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to its table. ``words``,
``lineage``, ``membership`` and ``components`` are what several of them share.
"""
