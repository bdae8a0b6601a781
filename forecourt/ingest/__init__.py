"""Ingestion of source tables and exchange rates into the warehouse, with an audit log of every load."""
