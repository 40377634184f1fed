"""bookline: order-book analytics on Spark.

Reads level-3 order feeds (adds, updates, deletes and trades), sets malformed
records aside, rebuilds every instrument's book and derives the level-1 history
of best bids and offers, in batch and as Structured Streaming jobs.

Every public function is a DataFrame-in, DataFrame-out transformation; the
caller owns the SparkSession, the paths and the credentials.
"""

__version__ = "0.1.0"
