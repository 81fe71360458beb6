"""Structured Streaming jobs over a folder of landed deliveries.

Each `*_writer` function takes the raw stream and an output folder, and returns a writer that is
fully configured except for its trigger. The folder holds the checkpoint and the versioned output
tables, which can be read at any time with `sources.versions.Version.latest`. The `stream_*` jobs
replay a stored delivery log through the same writers and return the final result.
"""
