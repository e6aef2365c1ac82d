"""Batch jobs that read from input paths and write to an output directory.

Each job returns its output :class:`~basketlens.sources.store.Store`. All tables are committed
atomically at the end of a run, so an interrupted job can safely be rerun.
"""
