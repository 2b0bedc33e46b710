"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, ids may be null or duplicated, each input row produces one
output row, and an output column overwrites an input column of the same name.
"""
