"""Competitor price monitoring on Apache Spark.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations. ``sources`` handles
file I/O, ``models`` trains models and ``streaming`` updates results incrementally as rows arrive.
``plans`` composes these into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
