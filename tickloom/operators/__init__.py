"""DataFrame transformations for ticks and messages."""
