"""Generic distributed operators used by the portfolio jobs."""
