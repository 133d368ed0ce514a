"""Structured Streaming jobs: the extract and the cleaning load as checkpointed streams.

Each stream's sink is ``foreachBatch`` running the same batch code as the daily jobs.  Every
micro-batch publishes its outputs with one commit of the table store, and re-delivered
micro-batches are no-ops (logged files are skipped; bronze objects are overwritten by name),
so a restart from the checkpoint neither loses nor repeats records.
"""
