"""Statistical models fitted to ticks."""
