"""Schemas, raw readers, catalog routing and CSV export."""
