"""brindle: registry profiling, cereal rating regression and age-band
classification as Spark DataFrame and MLlib jobs.

Sub-packages:

* ``sources``   - reading tables and CSV text, writing result tables.
* ``functions`` - Column-level building blocks (hash splits, predicates,
  array math) that stay inside Spark's code generation.
* ``operators`` - DataFrame -> DataFrame operators (grouping, quantiles,
  encoding, splits, validation, regression, the small neural network).
* ``plans``     - the end-to-end jobs, each a function of
  ``(spark, data_dir)`` that reads the named tables from ``data_dir``.
* ``streaming`` - Structured Streaming versions of ingest and counts.
"""

__version__ = "0.1.0"
