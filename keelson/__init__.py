"""keelson: fleet reporting jobs on Apache Spark.

Subpackages: ``sources`` (readers and sinks), ``functions`` (column
expressions for the report rules), ``operators`` (reusable DataFrame steps),
``plans`` (the jobs, each with reference SQL beside it) and ``streaming``
(the continuous list unpacker).
"""
