"""Named jobs: each reads the feeds below a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; tables and models they write go below
the session's warehouse and checkpoint folders.
"""
