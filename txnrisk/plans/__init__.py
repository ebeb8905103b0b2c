"""Predefined jobs and reports. Each takes a session and a data directory and returns a DataFrame.

A plan composes readers, operators and jobs. Plans that write output use a new directory under
``spark.checkpoint.dir`` and return the output read back from it. Setting ``spark.txnrisk.runName``
pins that directory, so that an interrupted plan resumes when rerun.

Where a plan's result can be expressed in SQL, an accompanying ``..._SQL`` constant holds a DuckDB
reference query over the same tables. It is written for clarity rather than scale, and the tests
validate the plan against it.
"""
