"""Preparing text corpora for training language models.

Each module holds one operator: DataFrame in, DataFrame out.  ``queries`` applies
them to whole tables of a folder.  Texts may be null or empty, ids may repeat,
and further columns pass through unless a docstring says otherwise.
"""
