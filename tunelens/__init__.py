"""tunelens: listening analytics, recommendation and listener matching on Spark.

Every job is a plain function from DataFrames to DataFrames (or a writer of
tables), built on the DataFrame API and MLlib so that Catalyst plans it and
the same code runs on one laptop core or a thousand executors.

Sub-packages:

* ``sources``   declared-schema readers for the raw tables and the sinks.
* ``functions`` column expressions: strict date parsing, hashing, vectors, text.
* ``operators`` table-in, table-out jobs: cleaning, quality, summaries,
  features, encoding, the recommender, matching and reports.
* ``plans``     end-to-end jobs that write their outputs.
* ``streaming`` Structured Streaming and incremental (micro-batch) jobs.
"""

__version__ = "0.1.0"
