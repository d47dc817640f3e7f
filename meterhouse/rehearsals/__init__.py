"""Dry runs: each executes a job against a scratch branch of the warehouse and returns what it wrote.

Like reports, they take a SparkSession and a warehouse folder and leave that folder unchanged. Use
them to preview a load or repair before applying it.
"""
