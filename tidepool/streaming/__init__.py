"""Structured Streaming jobs: queue decoding, the seen-set filter, link publishing,
log routing, rolling histories and the crawl loop over stored pages.

Every job reads its input as a file stream, writes to a checkpointed sink and can
be stopped and restarted at any point: the checkpoint records which input files
were processed and the file sink's log records which output files were committed,
so a restart neither skips nor repeats a row.
"""
