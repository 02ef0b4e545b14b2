"""Graph algorithms on edge lists aggregated by Spark.

A city's route graph has only a few thousand edges regardless of trip volume, so running a Spark
job per iteration would be mostly overhead. Each algorithm therefore checks the graph size,
processing small graphs in memory and larger ones with iterative joins.
"""
