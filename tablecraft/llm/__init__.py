"""Operators for preparing text corpora: filtering, de-duplication, mixing and tokenizing.

Every operator takes a ``documents``-like table (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or a ``pages`` table, needs only the columns it names,
and works on whole texts of all rows.
"""
