"""Incremental jobs: claims cleaned as files arrive, and running claim totals per contract-month."""
