"""Operators for preparing language-model training data from large document tables.

Each module holds one operator with its own interface; ``queries`` applies the
operators to the document, page and embedding tables of a folder.
"""
