"""Exact and approximate k-nearest-neighbour fraud classification on Spark.

The package turns labelled card transactions into standardized feature
vectors, splits them repeatably into train and test sets, classifies the test
rows by a distributed k-nearest-neighbour search and scores the predictions.
Every step is a function from DataFrames to DataFrames; the jobs in
``cardknn.plans`` chain them and store their outputs.

Subpackages:

* ``functions`` - column expressions (split hash, number checks, distances).
* ``sources``   - readers and writers: the transaction feed, raw CSV lines,
  label-first hand-off files, metrics reports and quarantine tables.
* ``operators`` - validation, scaling, splits, the kNN join, votes, metrics.
* ``plans``     - the end-to-end jobs (scale, sample, knn and their variants).
* ``streaming`` - Structured Streaming versions of ingest, scoring and stats.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
