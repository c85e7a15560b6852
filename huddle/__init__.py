"""Match-event analytics on Spark.

Turns a feed of play-by-play messages and a schedule change feed into clean
tables, per-team and per-game rollups, leak-free rolling features, a labelled
model table, and boosted-tree win / point-difference models with time-ordered
evaluation. Every stage is a DataFrame plan; Spark ML fits the models.
"""

__all__ = ["session"]
