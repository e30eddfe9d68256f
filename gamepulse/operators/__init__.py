"""Operators of the gamepulse library."""
