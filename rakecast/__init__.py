"""Freight demand analytics and forecasting on Spark.

The library turns demand headers, demand legs and the station list into a flat
demand table, builds gap-free daily series per loading station, derives the
carried-over backlog and rolling extrema with window functions, fits and applies
one multi-day forecasting network per station in parallel, and keeps a daily
report that scores each forecast against what happened.

Layout:

* ``sources``   - reading and writing tables, files, models and the report history
* ``functions`` - column expressions (station labels, day parsing, errors)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the named jobs, each reading the source tables from a folder
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
