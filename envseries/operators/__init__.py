"""DataFrame jobs over the hourly tables and the stored replies."""
