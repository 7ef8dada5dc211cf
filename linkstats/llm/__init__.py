"""Preparing text corpora for language-model training.

Each module holds one operation over a documents (or pages) table: a function
from DataFrame to DataFrame with its parameters, and a ``*_of_folder`` job that
applies it to a folder of Parquet tables.
"""
