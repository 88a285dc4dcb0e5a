"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames shaped like ``documents`` (doc_id, text, lang, source),
``pages``, ``benchmark``, ``labels`` or ``conversations`` and returns a DataFrame. A word is a
run of characters other than ASCII white space, everywhere in this package.
"""
