"""Operators for preparing text corpora: filters, duplicate removal, tokenisation,
packing, vector search and language-model scoring.

Every operator takes DataFrames and names of columns and returns a DataFrame.
``queries`` applies them to a folder of tables.
"""
