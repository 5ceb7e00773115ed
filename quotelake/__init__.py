"""quotelake: market quote analytics on Spark.

Loads per-instrument daily quote files into a typed bronze table, builds daily
silver bars and monthly gold summaries, keeps versioned bar history and
published summary snapshots, and serves filtered views and JSON records.

Every transform is a ``DataFrame -> DataFrame`` function over Spark's built-in
expressions; I/O lives in ``sources``, ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
