"""Structured Streaming jobs over landed file drops.

Each job reads a landing folder as a file stream, so every new file is
picked up once, and applies it in ``foreachBatch`` with the same operators
the batch jobs use. Progress lives in the stream's checkpoint folder and the
results in a :class:`~billwright.sources.store.VersionStore`; writes are
keyed by batch, so a rerun after a failure replaces what the failed attempt
wrote instead of adding to it.
"""
