"""Tillbook: a bronze, silver and gold warehouse for multi-channel retail data, on Apache Spark."""

__version__ = "0.1.0"
