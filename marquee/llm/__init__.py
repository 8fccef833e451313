"""Operators that turn a crawled corpus into training data for language models.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to whole tables.  Nothing outside this subpackage imports it.
"""
