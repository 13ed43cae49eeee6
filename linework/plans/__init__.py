"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``folder/<table>.parquet`` and returns a DataFrame.  Jobs that write
output place it in a fresh folder under the session's scratch root and
return what they wrote.  Where a job's result can be stated in plain
SQL, the module holds that statement as a constant beside the job.
"""
