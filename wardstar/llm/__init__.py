"""Operators that turn a raw text corpus into training data for language models.

Input DataFrames need `doc_id` and `text` columns (`page_id` and `url` for pages). Other columns are
read only on request, so they can have any name. Nothing outside this package imports it.
"""
