"""Partner billing and receivables analytics on Apache Spark."""
