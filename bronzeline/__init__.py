"""bronzeline: metadata-driven lakehouse ingestion on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (readers and writers), ``plans`` (end-to-end jobs
and their reference SQL) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
