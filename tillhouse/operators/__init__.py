"""Storage-agnostic DataFrame transformations.

Most are lazy and only build a query plan. Those that reuse an intermediate result materialize it
to scratch storage, so calling them triggers Spark jobs.
"""
