"""stationlab: weather-station analytics on Spark.

Loads daily observations and fixed-width station metadata, enriches and
profiles them, measures distances between stations and computes
temperature and rainfall summaries. Every operator is a function from
DataFrames to a DataFrame, so the whole chain stays one lazy Spark plan.

Layout:

* ``functions`` - column expressions (parsing, country code, great-circle distance)
* ``sources``   - readers for the daily table, fixed-width lines and CSV folders; sinks
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that read a data folder and return a result
* ``streaming`` - incremental ingest and correction-feed jobs
"""

__version__ = "0.1.0"
