"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or files;
``jobs`` runs them over a data folder.
"""
