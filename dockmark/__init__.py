"""Spark jobs for bike-station snapshots, large collections of linked notes and training corpora."""

__version__ = "0.2.0"
