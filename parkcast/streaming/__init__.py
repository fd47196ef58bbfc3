"""Streaming jobs that incrementally update output tables as files arrive.

Readings can arrive days late and must still be processed, so watermarks can't be used. To avoid
unbounded streaming state, most of these jobs append their input to a log table and recompute only
the results affected by each micro-batch.

By default, a job processes all available files and stops. Rerunning it with the same `out_dir`
resumes from its checkpoint. With a trigger `interval`, it keeps running.
"""
