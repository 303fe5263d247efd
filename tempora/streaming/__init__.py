"""Restartable Structured Streaming jobs over the record tables.

Each job reads a table as a file stream, keeps running aggregates in Spark's
checkpointed state store (no watermark, so no row is ever dropped for being
late) and writes every micro-batch's changed rows to an output table. Each
micro-batch goes to its own ``batch=<id>`` folder, and the current result is
one newest row per key. A batch replayed after a failure only adds copies of
its rows, so a stop and restart neither lose nor double count anything.
"""
