"""Structured Streaming jobs over the load feed.

Each job stores its tables and checkpoint in ``output_dir``, processes new feed files incrementally,
and returns the current table. Later runs resume from the checkpoint. No job sets a watermark, because
corrections must be applied however late they arrive; state is therefore kept in RocksDB rather than on the heap.
"""
