"""Streaming jobs that update tables as files arrive.

Figures are revised years later and responses arrive weeks late, so no job uses a watermark or
drops late data. Results are independent of arrival order and restarts.
"""
