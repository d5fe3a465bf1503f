"""rnaspark: RNA chemical-reactivity data preparation, profiling, scoring and
training-log analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers and writers for measurement, structure, scoring and
  training-log tables, and the stored example and submission layouts.
- ``functions``: column-level building blocks (symbol codes, array encoders,
  padding, masks, seeded hashes).
- ``operators``: DataFrame-to-DataFrame operators (selection, joins,
  examples, ranking, statistics, scoring, training-log analysis, models).
- ``plans``: end-to-end jobs that read a folder of tables and return results.
- ``streaming``: Structured Streaming jobs over the training log and
  incremental merges of prepared examples.
"""

__version__ = "0.1.0"
