"""Jobs that ingest events from the archive into the event table.

``sql`` holds the reference SQL that the tests compare these queries against.
"""
