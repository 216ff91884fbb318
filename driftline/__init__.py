"""driftline: message ingest, event-time window analytics and text routing on PySpark.

The library is a set of functions over DataFrames. Sources read messages,
lines and sequences; operators parse, route, window and aggregate them;
sinks land results in files and tables; ``plans`` composes them into the
named jobs a data team runs; ``streaming`` holds the continuous versions.
"""

__version__ = "0.1.0"
