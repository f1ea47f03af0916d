"""A PySpark retail sales warehouse: ingestion, marts, reports, segmentation and recommendations."""

__version__ = "0.2.0"
