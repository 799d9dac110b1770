"""ridgeline: bike-share warehouse jobs on Apache Spark.

Loads raw trip CSV lines, weather JSON documents and server log records,
reports on them through a star schema, publishes row-filtered and masked
partner extracts, and recovers tables from earlier snapshots.  Every job is
a function that builds a Spark DataFrame; Catalyst plans and runs it.
"""

__version__ = "0.1.0"
