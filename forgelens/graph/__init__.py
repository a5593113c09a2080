"""Algorithms on the graph of actors and the repositories they are active in.

The graph stays bipartite throughout. Projecting it onto repository pairs would produce a quadratic
number of edges for each high-degree bot. The jobs run eagerly, save each iteration to the cluster's
checkpoint directory, and return a materialized result.

``sql`` provides plain SQL reference implementations, where possible, for tests to compare against.
"""
