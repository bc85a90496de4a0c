"""Read input tables and publish results on any file system that Spark supports."""
