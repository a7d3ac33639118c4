"""Preparation of text corpora for training language models.

Each module holds one operation on tables of documents, web pages or
conversations: a general operator over a DataFrame and a query function
``(spark, base_dir)`` that applies it to a whole stored table.
"""
