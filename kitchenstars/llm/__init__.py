"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators take and return DataFrames;
``jobs`` applies them to the tables in a data directory.
"""
