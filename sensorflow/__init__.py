"""sensorflow: turn landed city temperature feeds into analytical tables with Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``), column
functions (``functions``), readers (``sources``), batch jobs (``plans``) and
Structured Streaming jobs (``streaming``).  Every operator works on the whole
input and leaves physical planning to Catalyst.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
