"""Streaming of the gamepulse library."""
