"""forecourt: DataFrame jobs over a dealership inventory.

The package answers parameterised lookups, joins and grouped counts over a
vehicle fact table and a colour dimension, mutates the fact table as new
immutable snapshots, builds read-optimised copies, profiles skew and key
selectivity, audits text that a narrowing conversion would damage, replays a
stored-procedure call log and applies a change feed, in batch and as a stream.

Every job is written with the DataFrame API so Catalyst can push filters into
the Parquet scan, prune columns and choose join strategies; no job pulls table
data through the Spark driver.
"""

__version__ = "0.1.0"
