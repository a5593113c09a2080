"""Metrics and reports implemented as DataFrame plans over the event table.

``sql`` provides a reference SQL query for each exact result. The four metric queries define the
published views, and the tests compare every plan with its reference query.
"""
