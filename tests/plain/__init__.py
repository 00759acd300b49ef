"""Simple, unoptimized pure-Python reference implementations that the Spark jobs must match."""
