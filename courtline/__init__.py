"""courtline: a Spark-native box-score analytics engine.

Raw player and team box scores of any number of seasons go in; cleaned facts,
player stints, possession-based team and player ratings, data-quality flags
and gated JSON snapshots come out. Every operator is a DataFrame-to-DataFrame
function keyed by ``season``, so one job rates every season at once.
"""

__version__ = "0.1.0"
