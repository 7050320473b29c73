"""Taxi-trip analytics on Spark: validated trips, monthly tables and top-K rankings.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
steps), ``sources`` (readers, parsers and writers), ``plans`` (complete
analyses and jobs) and ``streaming`` (incremental versions).
"""

__version__ = "0.1.0"
