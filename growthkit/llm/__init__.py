"""Preparing text for training language models.

Each module holds one operator that takes and returns DataFrames. ``jobs``
applies them to tables in a folder. Texts are always processed whole.
"""
