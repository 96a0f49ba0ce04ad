"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of texts, pages or
conversations; ``reports`` applies them to the stored tables.
"""
