"""Operators that turn text corpora into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Every operator treats null text as an empty
string, replaces invalid UTF-8 with U+FFFD, processes text without truncation, and returns an empty
result for empty input. Reports contain only their documented columns, and filters return the input
columns unchanged, so additional input columns may have any name.

Nothing else in the library imports this package.
"""
