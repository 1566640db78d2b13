"""carelake: layered (bronze, silver, gold) batch analytics for hospital record feeds on Spark.

The package turns three raw feeds (patients, encounters, treatments) into validated,
analysis-ready tables:

* ``sources``    readers for the feeds (CSV or Parquet against fixed schemas), lineage
                 stamping, storage profiles and table sinks;
* ``functions``  column expressions (strict date parsing, category clean-up, hash draws);
* ``operators``  DataFrame-to-DataFrame building blocks: typing, quality checks,
                 foreign-key joins, cleaning, star-schema modelling, KPIs and analytics,
                 synthetic table generation;
* ``plans``      the jobs that compose them: the one-shot and staged layered runs,
                 reports, and the catalog of named queries over a folder of feeds;
* ``streaming``  continuous ingestion of arriving encounter files.

``python -m carelake`` runs the pipeline from a configuration file, one stage per
scheduler task or all at once.

Every operator is a plain function over DataFrames, so Catalyst sees one declarative plan;
only gates, sinks and jobs trigger Spark actions.
"""

__all__ = ["model"]
