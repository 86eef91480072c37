"""simrec: a near-real-time item-to-item video recommender on Apache Spark.

Batch jobs turn raw access logs, similarity files and the serving table into
typed tables, neighbour lists and reports; Structured Streaming jobs do the same
continuously over the log topics.  Everything is built from DataFrame
expressions so that Catalyst can prune, push down and whole-stage-compile it.
"""

__version__ = "0.1.0"
