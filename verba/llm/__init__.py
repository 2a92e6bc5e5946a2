"""Preparation of text corpora for training language models.

Every operator takes DataFrames with the columns it names and ignores or
keeps the rest; ``jobs`` applies each one to the tables of a folder.
"""
