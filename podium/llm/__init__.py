"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
embeddings, and the functions that apply it to a folder of Parquet tables.
"""
