"""OLAP cubes over a stream of taxi trips, built with PySpark."""

__version__ = "0.1.0"
