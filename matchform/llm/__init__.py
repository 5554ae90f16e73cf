"""Operators that turn a raw text corpus into training data for language models.

They take documents with the columns ``doc_id`` and ``text``. Unless an operator's docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces one output row, including duplicates and rows with a null id;
- empty input produces an empty result with the usual schema;
- extra columns are never read, whatever their names: reports drop them and filters pass them through.
"""
