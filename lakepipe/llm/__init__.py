"""Preparing training text: counting, filtering, deduplicating and mixing documents.

Operators take DataFrames and return DataFrames.  Tables of documents have
the columns ``doc_id, text, lang, source, n_chars``; tables of web pages have
``page_id, url, html``.  :mod:`lakepipe.llm.jobs` applies each operator to the
tables of a folder.
"""
