"""Chartloom: build a clinical warehouse and reports from health record bundles on Apache Spark."""

__version__ = "0.1.0"
