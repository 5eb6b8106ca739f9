"""Text corpus preprocessing for language-model training.

Document-level operators are column expressions, so they preserve all rows and columns.
Corpus-level operators take a DataFrame and read only the specified columns.
"""
