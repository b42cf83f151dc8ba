"""tandem: find which things go together in large tables and text, on Spark.

The library ranks ordered pairs (adjacent words, consecutive events, pair
lines) by relative frequency or by Dunning's G2 log-likelihood ratio, finds
each item's most frequent neighbours within a sliding window over ordered
lists, and builds group-count leaderboards and per-row reports over any table
Spark can read.  Every analysis is a lazy ``DataFrame -> DataFrame``
transformation built from Spark's own expressions, so Catalyst plans it and it
runs distributed.
"""

__version__ = "0.1.0"
