"""Retail till warehousing and near-duplicate tender detection on Apache Spark.

Each layer depends only on those listed before it:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: readers and writers for files, the data lake, the index and databases.
- ``plans``: end-to-end batch jobs.
- ``streaming``: Structured Streaming versions of the same jobs.
- ``queries``: single-call queries over a directory of Parquet tables.
- ``llm``: optional operators that prepare a corpus for training language models.
"""

__version__ = "0.1.0"
