"""Sources of the gamepulse library."""
