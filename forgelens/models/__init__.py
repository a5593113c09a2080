"""Models trained on event data and evaluated on held-out data.

Features are Spark aggregates with one row per actor or repository. The models are linear or
count-based, so fitting is deterministic and takes only a few passes over those rows.
"""
