"""Plans of the gamepulse library."""
