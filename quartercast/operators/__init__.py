"""DataFrame operations that take their key, period and measure columns as arguments."""
