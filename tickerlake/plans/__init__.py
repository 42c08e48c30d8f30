"""Jobs over a folder of input tables: each function takes (spark, folder) and returns a DataFrame.

Jobs that store something write under a fresh folder in the shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""
