"""Operators that turn a raw text corpus into training data for language models.

Every operator takes DataFrames and returns one. Documents have at least `doc_id` and `text`. An
operator that adds columns replaces those of the same name and passes all others through.
"""
