"""Operators that turn crawled text into training data: quality rules, de-duplication, source
mixing, tokenization, toxicity, HTML extraction and archive writing, each a Spark job.

The operators take DataFrames and column names and can be used on their own. ``queries`` applies
them to the ``documents`` and ``pages`` tables of a folder.
"""
