"""clueflow: gameplay event logs to session features, per-question models and tuned blends, on Spark.

The package is a set of DataFrame -> DataFrame functions driven by a column-role spec:

* ``sources``   -- reading the event log, raw CSV uploads and answer keys; prediction and model stores.
* ``functions`` -- Column-level helpers (label keys, magnitudes, fixed-decimal text, integer thresholds).
* ``operators`` -- reusable transformations: cleaning, exact and approximate quantiles, encoders,
  profiling, session windows, splits and ranking, feature recipes, metrics and blending.
* ``plans``     -- the named jobs, each ``job(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming ingestion and an incrementally maintained feature table.
"""

__version__ = "0.1.0"
