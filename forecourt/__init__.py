"""Warehouse loads, marts, reports and streams for a vehicle-rental business, on Apache Spark."""

__version__ = "0.1.0"
