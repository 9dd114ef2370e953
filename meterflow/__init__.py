"""meterflow: interval meter data curation and reporting on Apache Spark.

The library finds gaps in 15-minute meter readings, fills each missing slot
from the same time of day on earlier comparable days, rolls curated readings
up by account and month, enriches customers with industry and geography, and
sets metered usage beside utility-reported sales. Every operator is a function
from DataFrames to a lazy DataFrame built from Spark SQL expressions, so one
plan serves a laptop and a cluster alike.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
