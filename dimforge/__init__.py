"""dimforge: warehouse-modelling operators as lazy Spark DataFrame functions.

Cumulative dimensions, slowly changing dimensions, property graphs, fact
tables, activity date lists and bitmasks, reduced (array-packed) facts,
microbatch and streaming deduplication, data checks and table layout.
"""

__version__ = "0.1.0"
