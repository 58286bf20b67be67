"""Named queries over a folder of Parquet tables, and file-to-file jobs.

Every query takes ``(spark, tables_dir)``: it reads the tables it needs from
``tables_dir`` and returns a DataFrame, leaving all the work to the operators.
"""
