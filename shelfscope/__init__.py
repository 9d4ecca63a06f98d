"""Spark jobs for a product catalogue with customer reviews.

The package is organised as ``sources`` (declared table schemas, CSV scans, sinks),
``functions`` (column expressions), ``operators`` (DataFrame-to-DataFrame building blocks),
``plans`` (the jobs, each a function of a session and a table folder) and ``streaming``
(the same jobs kept current over a review stream).
"""
