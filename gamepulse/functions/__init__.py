"""Functions of the gamepulse library."""
