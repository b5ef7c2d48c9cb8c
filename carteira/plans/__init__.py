"""The warehouse model (silver, dimensions, facts) and the portfolio reports built on it."""
