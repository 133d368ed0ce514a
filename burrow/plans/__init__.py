"""Jobs over a data folder: each reads the stored tables it needs and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per
table (``inspections.parquet``, ``feed_rows.parquet``, ...).  Jobs that write (bronze
batches, new table versions, quarantine, logs) do so under a fresh folder below the
session's checkpoint directory and return what they wrote, read back.
"""
