"""End-to-end jobs over the input tables.

Each public function takes ``(spark, root)``, where ``root`` is the folder
holding one Parquet dataset per table, and returns a DataFrame. Jobs with
sinks write them under a fresh folder of the session's shared checkpoint
directory and return a read of what they wrote.
"""
