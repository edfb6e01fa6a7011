"""End-to-end jobs over a folder of the archive's tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns its result as a DataFrame.  Jobs
whose work includes writing (per-object outputs, quarantines, partitioned
Parquet, streams) write under a fresh folder of the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
