"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, operators read only the ``doc_id`` and ``text`` columns, so other columns may have
any name. Each row is treated as a separate document, even if its id is null or duplicated, and null text is
treated as empty. Empty input produces empty output. Texts are always processed in full.
"""
