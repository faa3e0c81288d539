"""DataFrame transformations that are independent of where tables are stored.

Most are lazy and only build a query plan. Those that iterate or reuse an expensive step eagerly
materialize intermediate results to the shared scratch directory; see `lanemart.scratch`.
"""
