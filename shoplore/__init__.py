"""Customer analytics for online shops on Apache Spark."""
