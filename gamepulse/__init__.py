"""gamepulse: player-activity analytics on Spark.

Presence and achievement messages land in an append-only message log; a
friend-list API supplies player profiles.  The package turns those raw inputs
into enriched presence, play sessions, distinct-game counts, weekly achievement
scores and longest-session records, in batch and as Structured Streaming jobs,
plus the reports built on them.

Layout:
  sources/    reading the logs and the friend list, payload decoding, wire encoding, sinks
  functions/  scalar Column expressions (title types, UTC time arithmetic)
  operators/  DataFrame -> DataFrame operators (ordered scans, sessions, scores, ...)
  plans/      named jobs and reports composed from the operators
  streaming/  the stateful streaming forms of the jobs
"""

import sys

from pyspark import cloudpickle

from gamepulse.session import build_session, shared_dir

# Python code this package sends to executors (foreachBatch functions,
# pandas functions) is pickled by value, so workers need PySpark but
# not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "shared_dir"]
