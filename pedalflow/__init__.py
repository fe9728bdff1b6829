"""pedalflow: bike-share analytics on Spark.

Turns landed trip files, station feeds and hourly weather into clean tables,
hourly station demand enriched with weather, and a change log of station
availability, using DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
