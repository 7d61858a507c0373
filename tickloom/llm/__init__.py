"""Operators that prepare text corpora for training language models. The rest of tickloom does not use them.

Every operator takes DataFrames and the names of the columns it needs. Other columns never affect it,
regardless of their names. An operator that adds columns overwrites input columns of the same name.
"""
