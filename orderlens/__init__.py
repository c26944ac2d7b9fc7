"""orderlens: Spark-native analytics for online-shop orders and repeat buying.

The library audits and cleans raw marketplace exports, builds a validated
star schema, computes revenue, retention, RFM and category analyses and BI
extracts, and trains, evaluates and applies a churn model with Spark MLlib.
Every step is a lazy DataFrame function, so Catalyst plans each job as a
whole and the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
