"""End-to-end jobs: each takes a session and the folder holding the raw extracts.

Expected-result SQL constants (``*_SQL``) state what a job returns in plain SQL over
views named after the raw extracts (``shop_orders``, ...); the test suite runs
them in DuckDB and compares.
"""
