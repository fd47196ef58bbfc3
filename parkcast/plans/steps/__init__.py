"""Individual steps of the larger jobs, each run on its full input.

Each step exposes an intermediate result, for tracing a published metric back to its source.
"""
