"""tidemark: subscription-business analytics as composable Spark DataFrame operators.

Raw application, billing, tracking and change-log tables go in; recurring
revenue (MRR), lifecycle events, revenue facts, engagement, feature adoption,
cohort retention, attribution, lifetime-value features, type-2 history tables
and data-quality reports come out. Every operator is a pure function from
DataFrames to a DataFrame built from native Spark expressions, so Catalyst
plans it and the work runs on the executors.

Layout:

* ``tidemark.functions`` - reusable column expressions (money, keys, time, text).
* ``tidemark.sources``   - declared source schemas and schema-checked readers.
* ``tidemark.operators`` - staging, finance, product, marketing, analyses,
  history, identity, quality and model operators.
* ``tidemark.plans``     - jobs that read a source folder, build and publish
  tables, including incremental and restatement runs.
* ``tidemark.streaming`` - Structured Streaming versions of the ingest and
  engagement jobs.
"""

__version__ = "0.1.0"
