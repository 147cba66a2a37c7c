"""Operators that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``sluice.llm.jobs``
applies them to a folder of corpus tables.
"""
