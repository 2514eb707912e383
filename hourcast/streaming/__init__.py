"""Structured Streaming jobs over the demand topic and the request stream.

Every sink is keyed by micro-batch id or by week, so a micro-batch that is
replayed after a failure rewrites the same folders instead of adding rows,
and the checkpoint of each query lets it resume where it stopped.
"""
