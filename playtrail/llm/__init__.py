"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are ignored regardless of name, except that filters pass them through unchanged.
"""
