"""Read-only data quality checks and audits. Each takes a SparkSession and a warehouse folder."""
