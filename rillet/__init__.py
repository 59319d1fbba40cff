"""rillet: batch text, record and link-graph analytics as Spark DataFrame jobs.

The package is organised by what a caller reaches for:

- ``rillet.functions``: Column expressions (tokenisers, blank and number tests,
  URL hosts, strict casts) that stay inside Spark's JVM and whole-stage codegen.
- ``rillet.sources``: readers and writers for text lines, whole files, CSV,
  JSON Lines and delimited records, including quarantine of bad input.
- ``rillet.operators``: reusable DataFrame -> DataFrame operators (keyed
  aggregation, joins, cogroup, ordering and sampling, layout, extension hooks).
- ``rillet.plans``: the end-to-end jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
- ``rillet.streaming``: incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
