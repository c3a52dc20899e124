"""Operators that prepare text corpora for training language models.

This subpackage is standalone: nothing else in the library imports it.
"""
