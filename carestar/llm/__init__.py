"""Operators that prepare and judge text and vectors for training language models.

Every operator is a function of DataFrames; the registered queries beside them
take (spark, folder) and read the folder's tables.
"""
