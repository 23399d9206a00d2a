"""Operators that turn web pages and documents into training data for language models.

Each operator is a DataFrame transformation in its own module; ``queries`` applies them to a
folder of tables. The rest of the library does not depend on this package.
"""
