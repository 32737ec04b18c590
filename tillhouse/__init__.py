"""A retail data warehouse and analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` defines column expressions, ``operators`` and
``models`` transform DataFrames, ``plans`` composes them into batch jobs, and ``streaming``
updates tables as files arrive. ``runtime`` provides the Spark session and shared scratch storage.
"""

__version__ = "0.1.0"
