"""Scalar column functions: payload codec, event-time parsing and amounts."""

__all__ = [
]
