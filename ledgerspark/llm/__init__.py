"""Operators that prepare text for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions over a
table of documents (``doc_id``, ``text``, ...); :mod:`ledgerspark.llm.jobs`
applies them to a folder of tables.
"""
