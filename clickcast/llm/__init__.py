"""Preparing large text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames, and the job that applies
it to the ``documents``, ``pages``, ``embeddings`` and ``labels`` tables of one folder.
"""
