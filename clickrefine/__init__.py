"""Load, refine and analyse e-commerce clickstream events with Apache Spark."""
