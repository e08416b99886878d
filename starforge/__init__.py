"""starforge: dimensional modelling on Spark DataFrames.

The generic layers (``functions``, ``operators``, ``sources``) know nothing about films. The
``plans`` layer applies them to a film-diary site: staging dimensions, cleaned warehouse
dimensions, a diary fact, a flat snapshot, reports, and repeatable loads into stored tables.
``streaming`` keeps the fact, date dimension and snapshot current from streamed deliveries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
