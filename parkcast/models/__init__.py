"""Models of how weather affects games. Each fitted model can be stored as a small table."""
