"""Text corpus preparation for language-model training.

Each operator takes and returns DataFrames; ``jobs`` applies them to stored tables. The rest of the library does
not depend on this subpackage.
"""
