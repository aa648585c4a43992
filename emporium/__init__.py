"""Retail marketplace warehouse on Spark.

Stages landed CSV and JSON feeds with change detection and an audit archive,
builds a star schema with key checks, and answers report queries, all as
DataFrame plans that scale with the data.
"""

__version__ = "0.1.0"
