"""Jobs that prepare text corpora for training language models.

Each module holds one operator: a function of columns or DataFrames that runs
on Spark, with its parameters as arguments. ``queries`` applies the operators
to the tables of a folder.
"""
