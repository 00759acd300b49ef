"""Spark jobs that turn crawled pages of a classified-ads site into a table of property listings."""

__version__ = "0.1.0"
