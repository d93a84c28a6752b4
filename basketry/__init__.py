"""Retail order analytics on Spark.

Ingest marketplace feeds, clean and profile them, report on sales, score and
segment customers by recency, frequency and spend, cluster them, and rank
products per customer by blending matrix factorisation with content
similarity. Every operator maps DataFrames to DataFrames; only fits and sinks
run jobs.
"""

__version__ = "0.1.0"
