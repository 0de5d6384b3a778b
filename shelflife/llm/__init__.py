"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` are dropped, since no result could reference them;
- duplicate rows are counted, and produce output, once per occurrence;
- extra columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
