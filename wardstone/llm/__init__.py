"""Preparation of text corpora for training language models.

Every module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any further columns); :mod:`wardstone.llm.jobs` applies them to
whole tables.  Nothing outside this package imports it.
"""
