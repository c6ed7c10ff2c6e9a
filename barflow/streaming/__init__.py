"""Stored tables that are kept current batch by batch.

Every job here is a function ``apply(batch, commit)`` that merges one batch of rows into a store.
:func:`barflow.streaming.runner.follow` feeds it from a Structured Streaming source, and
:mod:`barflow.streaming.replay` from tables at rest.

State lives in the store's tables rather than in per-key stream state. That lets a batch spread one
busy symbol over many tasks, and lets rows count however late they come: a watermark would drop
rows depending on where the batches happen to be cut.
"""
