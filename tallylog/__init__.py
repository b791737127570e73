"""HTTP access-log ingestion and analytics on Apache Spark.

``functions``  column expressions for timestamps, numbers, URLs, JSON and CSV
``sources``    topics, stored tables, the raw archive and CSV exports
``operators``  batch DataFrame transformations
``streaming``  Structured Streaming jobs that keep stored tables up to date
``models``     models trained and scored with Spark
``plans``      predefined end-to-end jobs that run on a directory of Parquet tables
``llm``        optional operators that prepare text corpora for language models
"""

__version__ = "0.2.0"
