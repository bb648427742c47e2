"""eventlake: order events to reliable per-order totals, on Spark.

Layers: ``functions`` (column expressions), ``operators`` (DataFrame ->
DataFrame steps), ``sources`` (topic, layer folders, snapshots),
``streaming`` (the stages as Structured Streaming queries) and ``plans``
(jobs that compose them over a folder of tables).
"""

__version__ = "0.1.0"
