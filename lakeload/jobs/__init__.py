"""Ready-made jobs over a folder of source tables.

Every job takes a SparkSession and the folder holding the source Parquet tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that load tables
write them under the session's shared work folder, in databases of their own.
"""
