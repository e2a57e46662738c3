"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame; ``jobs`` applies them to
the stored tables. Nothing else in the package imports this subpackage.
"""
