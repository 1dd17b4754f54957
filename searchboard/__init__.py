"""searchboard: search-log leaderboards, topic sets and hourly view totals on Spark.

The package turns tab-separated search-log lines, delivered by a message
broker or read back from rotated log files, into the three answers a
dashboard shows: the most viewed topics, the number of distinct topics and
the views in each hour of the day. Every transform is a DataFrame function
that works on batch and streaming input alike.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
