"""Pure-Python reference implementations that the Spark queries must match, written for clarity rather than speed."""
