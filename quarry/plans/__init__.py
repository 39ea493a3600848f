"""Analytics jobs, one function per report.

Every job takes ``(spark, data_dir)`` (plus keyword parameters) and returns a
DataFrame; jobs that publish a table write it and return what they wrote.
"""
