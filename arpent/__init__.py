"""Arpent: property-market analytics for Paris on Apache Spark.

* ``functions``: column expressions (text, numbers, HTML, JSON, geography, display).
* ``operators``: skew-safe, domain-agnostic DataFrame operators.
* ``sources``: input tables, files, and the store that publishes job outputs.
* ``plans``: the batch jobs, one package per domain.
* ``streaming``: the Structured Streaming jobs.
"""

__version__ = "0.1.0"
