"""Structured Streaming jobs that keep activity figures current as events arrive."""
from usagescope.streaming.conversion import read_login_conversion, stream_login_conversion

__all__ = [
    "read_login_conversion",
    "stream_login_conversion",
]
