"""Named jobs.  Each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Where a job's result
can be stated in SQL, the SQL sits beside it as a constant named
``<JOB>_SQL``; it reads the same tables as views and returns the same rows.
"""
