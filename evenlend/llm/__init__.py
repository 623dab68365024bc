"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, operators take *documents*: a DataFrame with ``doc_id`` and ``text``. Other columns are
ignored regardless of name, null text is treated as empty, and empty input produces empty output.
"""
