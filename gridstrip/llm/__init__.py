"""Text corpus preparation: language, duplicates, quality, mixing and tokens.

Each module holds one operator on a table of documents; ``queries`` applies
them to the ``documents`` table of a folder with production parameters.
"""
