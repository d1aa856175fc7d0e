"""Text operators for preparing language-model training data.

Every operator takes DataFrames, selects the columns it needs by name and
returns its own columns beside the row's id, so extra columns in the input
never clash with its results.
"""
