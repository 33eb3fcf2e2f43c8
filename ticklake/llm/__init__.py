"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; the ``*_report``
functions apply one to the tables of a folder and summarise its whole output.
"""
