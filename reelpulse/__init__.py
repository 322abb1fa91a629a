"""reelpulse: engagement analytics for a short-video app on Apache Spark.

Two production jobs sit at the core, each available as a batch query and as a
Structured Streaming query over the same DataFrame operators:

* buzz detection - fan quality interactions out over the friend graph and tell
  a viewer when friends' interactions with one reel reach two or more;
* comment toxicity - score comments, group them by post in 5-minute windows and
  flag windows where more than 30% of comments are toxic.

Around them sit decoding with dead letters, friend-graph parsing, side-table
upserts, data-quality reports, sliding and session windows, sketches and a
learned toxicity classifier.  Every function takes and returns DataFrames so
that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
