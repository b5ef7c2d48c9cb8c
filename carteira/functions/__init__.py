"""Column-level rules: cleansing of raw text, domain classifications, statistics tails."""
