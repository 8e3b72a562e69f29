"""tillroll: market-basket analysis on Spark DataFrames.

Finds items and item combinations that are bought together often, derives
association rules ``X -> y`` with exact support and confidence, scores
bundles and rules proposed by users, and stores or reports the results.
Everything is expressed as DataFrame operations so that Catalyst plans the
work and the same code runs on a laptop or a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "sinks", "streaming"]
