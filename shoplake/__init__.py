"""shoplake: marketplace order analytics on Apache Spark.

Raw extracts of orders, items, customers, products, sellers, payments and
reviews are loaded into typed bronze tables, cleaned and joined into silver
tables, and aggregated into gold summaries, headline figures, data-quality
profiles and CSV exports.  Every transformation is a function from Spark
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans it and the work is spread over the cluster.

Layout:
  functions/  column expressions shared by the jobs (revenue, rounding, UTC months)
  sources/    declared schemas, raw readers, catalog routing and CSV export
  operators/  DataFrame -> DataFrame transformations (cleaning, silver, gold, reports,
              quality, analytics, approximate statistics, graph, model, merges)
  plans/      end-to-end jobs that take (spark, source_dir) and return a result
  streaming/  Structured Streaming jobs over arriving extracts
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
