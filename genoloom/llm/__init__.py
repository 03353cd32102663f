"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, each input row produces one output row, other columns pass
through, and an existing column with the same name as an output column is overwritten. Empty input
produces an empty result.
"""
