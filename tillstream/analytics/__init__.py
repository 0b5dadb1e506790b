"""Batch analytics over bronze, silver and the topic, written as DataFrame transformations."""
