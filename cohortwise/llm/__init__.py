"""Operators that prepare text collections for language-model training.

Every operator is a function from DataFrames to a DataFrame and runs its work
in Spark tasks. ``queries`` binds each of them to the tables of one folder;
``corpus_pipeline`` at the repository top chains five of them.
"""
