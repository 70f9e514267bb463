"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to a folder of tables.  Texts are always read whole, and
a NULL text counts as a text without words.
"""
