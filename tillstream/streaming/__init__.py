"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame, a `RunConfig` and a target table. A `records`
parameter expects raw topic records. A `source` parameter also accepts `bronze.stream()`, which
skips decoding and allows column pruning.
"""
