"""Structured Streaming versions of the loader and the running counts.

Every stream reads files from a folder with a checkpointed offset log and
hands each micro-batch to ``foreachBatch``. A batch's output goes to its own
``batch_id=<n>`` folder, written with overwrite: if a batch is re-run after a
restart it replaces its own output, so no row is lost or counted twice. Each
batch writes pre-aggregated partial results; the current answer is a small
aggregate over all partials, and it does not depend on how rows were batched.
"""
