"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` holds the jobs that apply them to
the tables of a data folder.
"""
