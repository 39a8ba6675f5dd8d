"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator and, as ``*_query`` or under a plain name, the
function of (spark, data_dir) that applies it to a stored table. Nothing else in
the library depends on this package.
"""
