"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Unless an
operator documents otherwise, null text is treated as empty, empty input produces empty output,
other columns pass through, and output columns overwrite input columns of the same name.
"""
