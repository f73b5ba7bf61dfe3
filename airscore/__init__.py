"""airscore: air-quality readings analytics on Apache Spark.

The package cleans landed daily city readings, summarises them per city,
ingests delivered CSV exports, trains livability-score regressors and turns
their estimates into livability verdicts, all as DataFrame-in, DataFrame-out
functions that run unchanged from a laptop to a large cluster.

Subpackages:

- ``airscore.functions``: column expressions (dates, grades, levels, rounding).
- ``airscore.sources``: table readers and writers (Parquet, CSV, feed lines).
- ``airscore.operators``: cleaning, data-quality, report and feed operators.
- ``airscore.ml``: feature preparation, forest and network regressors, bundles.
- ``airscore.plans``: end-to-end jobs that read a folder of tables.
- ``airscore.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
