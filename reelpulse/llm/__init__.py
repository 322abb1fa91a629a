"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: its functions take and return DataFrames and state
what they do with null, empty, repeated and very long texts.  ``reports`` applies them
to a folder of Parquet tables.
"""
