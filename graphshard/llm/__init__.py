"""Jobs that clean, de-duplicate, label and tokenise text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame.  Beside each stands a short job
``f(spark, tables_dir)`` that applies it to a folder of Parquet tables.
"""
