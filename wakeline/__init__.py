"""Spark jobs that parse raw pages from a boat racing site into tables with six rows per race, one per boat."""

__version__ = "0.1.0"
