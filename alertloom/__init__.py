"""Alertloom: Spark batch and streaming jobs that group monitoring alerts into incidents."""

__version__ = "0.1.0"
