"""skytally: aircraft surveillance (ADS-B) analytics on Spark.

Receivers deliver JSON snapshots of the aircraft they can see.  This package
turns them into observations, daily sightings ("flights"), a position log,
route enrichment, rule-based alerts with a cooldown, and traffic reports, as
batch DataFrame jobs and as Structured Streaming jobs that share the same
operators.
"""

__version__ = "0.1.0"
