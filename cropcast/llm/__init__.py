"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames;
:mod:`cropcast.llm.queries` applies them to a folder of landed tables.
"""
