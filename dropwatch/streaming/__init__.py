"""Structured Streaming jobs over landed tables arriving as files.

Each job reads a landing folder with a declared schema, keeps its aggregation state
in Spark's checkpointed state store, and appends each micro-batch's changed keys to a
change log through ``foreachBatch`` (one folder per batch id, overwritten on replay,
so a batch replayed after a restart counts once); the current table is the latest
change per key. ``trigger(availableNow=True)`` processes what has
landed and stops; a scheduler reruns the job, which resumes from its checkpoint.
"""
