"""Operators that turn a text corpus into language-model training data.

Each module holds one operator with its own general interface; ``queries`` applies them to the
corpus tables below a folder and returns narrow, checkable results.
"""
