"""fleetlens: trip-record analytics on Spark.

Batch and streaming jobs that profile, clean, enrich and report on taxi trip
records, decode trip events from a message topic, and keep lasting tables up
to date.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans, prunes and pushes down the
work; I/O happens only at the edges (``fleetlens.sources``).
"""

__version__ = "0.1.0"
