"""Spark-native climate, disease and disaster risk analytics.

The package turns raw station readings, facility case reports, disaster
events and community emergency submissions into curated daily and monthly
series, hazard risk scores, action plans, triage queues, outbreak models,
evaluations and forecasts.  Every job is a DataFrame plan so that it runs the
same way on a laptop and on a large cluster.

Layout:

* ``sources``   - declared-schema readers, curation of raw feeds, sinks.
* ``functions`` - Column-level helpers (rounding, ramps, text normal forms).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - composed jobs that take ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the intake jobs.
"""

__version__ = "0.1.0"
