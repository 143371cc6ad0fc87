"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents (or pages) and the names of its id
and text columns, reads only those, and returns a DataFrame. The jobs in
:mod:`fieldqc.llm.jobs` apply them to whole tables of one folder.
"""
