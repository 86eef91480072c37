"""Readers and writers for the recommender's tables, streams and serving store."""
