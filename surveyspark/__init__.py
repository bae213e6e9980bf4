"""surveyspark: survey-microdata and place-indicator analytics as Spark DataFrame operators.

Modules:

* ``sources``    – declared schemas, readers, latest-landing resolution, upsert merges, snapshots.
* ``functions``  – null-preserving column helpers and the coded-value recode maps.
* ``operators``  – DataFrame -> DataFrame analytics (distributed ntile, within/between gap ratios,
  group profiles, significance tests, regression, resampling, imputation, matching, longitudinal
  and codebook tables).
* ``plans``      – one function per report, ``(spark, base_dir) -> DataFrame``, reading the landed
  tables below ``base_dir`` and composing operators.
* ``streaming``  – Structured Streaming upserts of arriving deliveries.
* ``sinks``      – CSV / Parquet writers and named table bundles.
"""

__version__ = "0.1.0"

import sys as _sys

# Python workers receive this package's UDF and applyInPandas functions by value, so executors
# need pyspark, numpy and pandas but not an installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
