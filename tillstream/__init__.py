"""Order stream analytics on Spark: a topic-to-bronze-to-silver pipeline and queries over each layer."""

__version__ = "0.1.0"
