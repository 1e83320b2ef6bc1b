"""strata: layered (Bronze, Silver, Gold) ingestion and quality reporting on Spark.

The package turns periodic raw files of trip records into clean, queryable tables:

* ``strata.sources``   folder listings, landing copies, Parquet footers, drift-tolerant
                       scans and the table sink/reader.
* ``strata.functions`` column expressions shared by every layer (time fields, rounding,
                       NULL-aware predicates, Parquet type mapping).
* ``strata.operators`` column-agnostic ``DataFrame -> DataFrame`` operators: keep rules,
                       flags, quantiles, bucketed metrics, profiles, top-k, deduplication,
                       model fits.
* ``strata.plans``     the taxi-trip preset and the jobs built from the operators.
* ``strata.streaming`` Structured Streaming variants of the ingest, clean and metric jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
