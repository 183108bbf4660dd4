"""Operators that prepare documents for training language models.

Each module holds one operator as a function of DataFrames plus the job that
applies it to the ``documents`` or ``pages`` table of a folder.
"""
