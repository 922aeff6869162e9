"""DataFrame transformations that never read the system clock and write no data other than checkpoints."""
