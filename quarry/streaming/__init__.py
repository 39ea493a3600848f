"""Structured Streaming jobs over the live logs.

Every job reads a folder of arriving Parquet files with a declared schema and
applies each micro-batch with ``foreachBatch`` as an idempotent merge into
tables: rows are de-duplicated against what earlier batches stored, the new
rows are appended, and the results of the days (or keys) the batch touched
are recomputed and overwritten.  Nothing is dropped as late, a replayed batch
changes nothing, and progress lives in the checkpoint folder, so a stopped
job resumes where it left off.
"""
