"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface over DataFrames and the
ready-made report that applies it to the tables of a data folder: token
archives, document fingerprints, sharding, pseudonyms, page extraction, source
mixing, near-duplicate joins, sequence packing, quality selection and quality
rules.
"""
