"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame -> DataFrame functions;
``jobs`` applies them to a folder of Parquet tables.
"""
