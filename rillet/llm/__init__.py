"""Operators that prepare text, pages, vectors and chats for model training.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to whole tables.
"""
