"""Training-data operators over document, page and embedding tables.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole tables and returns digest columns.  Nothing else in the library
imports this package.
"""
