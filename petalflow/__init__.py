"""petalflow: a PySpark engine for measurement ingest, lake loading, model
tracking and scoring.

Every public job is a function from DataFrames (or paths) to a DataFrame, so it
can be composed with ``df.transform`` and runs the same on a laptop and on a
cluster.  The query-level jobs live in :mod:`petalflow.plans`.
"""

__version__ = "0.1.0"
