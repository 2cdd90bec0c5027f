"""tracklake: a Spark-native lake for music chart and catalog data.

It unnests captured API responses into a dated lake, flattens landed
records into typed tables, matches tracks across the two feeds, computes
usage metrics and exports them as search-index documents.
"""
