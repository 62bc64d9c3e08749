"""millwright: cleaning, storage and reporting for factory-floor logs on Apache Spark.

The library turns four raw logs (machine health, production output, maintenance
work orders and quality defects) into typed, deduplicated tables and answers the
reports and dashboard feeds built on them. Every operator is a lazy DataFrame
transformation made of Spark's built-in functions, so Catalyst plans it and the
work spreads over the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
