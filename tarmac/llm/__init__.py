"""Operators that prepare text corpora for training language models.

Nothing else in the package imports this subpackage.
"""
