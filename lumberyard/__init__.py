"""lumberyard: Spark jobs for app-log ETL, wide-column ledgers, keyed analytics and streams.

Every operator is a function from DataFrame(s) to a DataFrame, expressed with the
DataFrame API or Spark SQL so that Catalyst plans it and Tungsten runs it.  Job-level
functions in :mod:`lumberyard.plans` read the raw tables from a folder and chain the
operators into the reports a data team runs.
"""

__version__ = "0.1.0"
