"""Yearly payment disclosures on Spark: from zipped CSV releases to typed tables and reports."""

__version__ = "0.1.0"
