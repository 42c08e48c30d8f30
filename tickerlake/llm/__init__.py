"""Jobs that prepare text and vectors for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables. Texts are processed whole. Rows are dealt out by Spark;
Python inside tasks works on Arrow batches.
"""
