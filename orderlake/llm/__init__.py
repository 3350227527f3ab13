"""Operators that prepare text and vectors for model training.

Each module holds one operator with its own general interface; ``queries``
applies them to whole table folders and returns one digest row per result.
"""
