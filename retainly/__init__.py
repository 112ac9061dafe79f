"""retainly: customer churn and retention analytics on Apache Spark.

The package audits and cleans a weekly subscriber extract, measures churn by
segment, scores and ranks at-risk customers, sizes revenue at risk, tests
whether segment differences are significant, prepares features, trains and
evaluates churn classifiers, explains them, and keeps streaming tables current.

Layout:
  sources/    declared schemas and readers for the raw tables
  functions/  reusable column expressions and distributed helpers
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs taking (spark, source_dir) that read tables and run operators
  streaming/  Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"
