"""Jobs that compose operators into runs and publish their outputs atomically."""
