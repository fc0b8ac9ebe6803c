"""tillstar: a Spark-native retail sales warehouse.

Cleans raw point-of-sale, customer and product extracts, joins sales to the
master data in batch or as a stream, loads a star schema with upserted
dimensions and a replay-safe fact table, and answers sales reports on top of it.
"""

__version__ = "0.1.0"
