"""Preparation of text and vector collections for training language models.

Every module holds one operator over a table of documents, pages or vectors;
``queries`` applies them to the tables of a data folder with production
parameters.  Nothing else in the library depends on this subpackage.
"""
