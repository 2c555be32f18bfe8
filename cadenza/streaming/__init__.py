"""Structured Streaming jobs over the store's feeds.

Every job reads a feed (a folder where files land, or one table file) as a
file stream, keeps its state in a checkpoint folder, and runs with an
``availableNow`` trigger: it processes what has arrived and stops, and the
next run resumes from the checkpoint. Results that are upserted are merged in
``foreachBatch`` keyed by the micro-batch id, so a replayed batch after a
restart changes nothing twice.
"""
