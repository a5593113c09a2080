"""Storage layer: the database, its partitioned Parquet tables and the metric views.

``sql`` contains the reference SQL that the tests compare these queries against.
"""
