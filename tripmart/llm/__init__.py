"""Operators that prepare text and vectors for training language models.

Each module holds one operator as plain functions over DataFrames;
``queries`` applies them with production settings to the stored tables.
"""
