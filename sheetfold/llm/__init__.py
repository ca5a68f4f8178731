"""Jobs that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame of ids and results;
columns of the input that an operator does not need are ignored, so extra
columns can never clash with its results.  ``queries`` applies each operator
to the tables of one folder.
"""
