"""Ready-to-run jobs over a folder of tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame.  Jobs that write put
their output under a fresh folder below ``spark.checkpoint.dir``.  Where the
result can be stated in plain SQL, the module keeps that SQL beside the job
(``*_SQL`` constants) so tests can compare the two.
"""
