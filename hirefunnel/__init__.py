"""Analytics for recruitment advertising on Apache Spark.

Trackers emit events for job ads. This library ingests those events from a polled feed through a topic into a
keyed event table, aggregates them into an hourly funnel in a warehouse, and reports on the result.
"""

__version__ = "0.1.0"
