"""Preparing text corpora for training language models: cleaning, filtering,
de-duplicating, encoding, packing and searching, as Spark jobs.

Each module holds one operator with a general interface; ``reports`` applies
them to a folder of corpus tables.
"""
