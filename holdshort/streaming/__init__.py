"""Structured Streaming jobs over the flight feed, the correction log and the score log.

Late-arriving records are never dropped, so results are independent of arrival order, micro-batch
size and restarts.
"""
