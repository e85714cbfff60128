"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface and a thin
``run_*`` query over the tables of a data folder. Texts are always processed
whole, and words are runs of characters other than ASCII white space.
"""
