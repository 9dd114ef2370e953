"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface;
:mod:`meterflow.llm.queries` applies them to the stored corpus tables.
"""
