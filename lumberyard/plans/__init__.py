"""Job-level functions: each takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` and returns the job's result as a DataFrame.

Jobs whose result is a table written for later jobs (partitioned log tables, report
cells, exports) write it below the session's shared work folder
(``spark.checkpoint.dir``) and return it read back.
"""
