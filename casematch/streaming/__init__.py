"""Structured Streaming versions of the loads, cache updates and counts.

Raw records land as files, one or more per fetch run; the file stream source
reads them in arrival order and ``foreachBatch`` applies the keyed logic of
the batch jobs to each micro-batch. Progress lives in the query checkpoint,
and every batch writes to its own ``batch=N`` folder of the output table,
replacing it when a restarted query repeats batch N, so a restart never
stores a row twice.
"""
