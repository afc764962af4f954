"""Basket analytics and product recommendations on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources`` readers and
table stores. ``jobs`` and ``streaming`` combine them into batch and streaming jobs that write tables, and
``plans`` exposes them as built-in queries over a directory of shop tables.
"""

__version__ = "0.1.0"
