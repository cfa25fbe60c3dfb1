"""Storage for job outputs and intermediate data on any file system that Spark can access."""
