"""msglake: a Spark engine for a network message archive.

It filters and unwraps a noisy feed of binary network messages, removes exact
duplicates against all history, groups the survivors into hourly or daily
length-prefixed archive files, compresses, publishes and reads those files at
scale, reconciles an object-store listing with its manifest, and reports
counters and service states, all as DataFrame jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in executor Python workers (archive decoding, framing,
# compression) are shipped by value, so executors need no installed copy
# of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
