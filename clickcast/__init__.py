"""Click prediction on ad-impression logs, written as Spark DataFrame and ``pyspark.ml`` jobs.

The package is organised by what each part does:

* ``clickcast.functions`` -- per-row column rules (OS, bid band, hour, banner class, interest flags).
* ``clickcast.sources`` -- schemas, JSON-lines parsing, CSV export and the model folder.
* ``clickcast.operators`` -- DataFrame operators: cleaning, sampling, category codes, metrics,
  data-quality checks, approximate summaries and model training.
* ``clickcast.plans`` -- the named jobs, each a function of ``(spark, table_dir)``.
* ``clickcast.streaming`` -- Structured Streaming versions of ingest, scoring, counting and dedupe.

Nothing here creates a SparkSession or changes its settings; callers supply the session.
"""

__version__ = "0.1.0"
