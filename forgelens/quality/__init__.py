"""Data quality checks for the source archive and the imported data.

``sql`` holds a reference SQL query for each check, which the tests compare results against.
"""
