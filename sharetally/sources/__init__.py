"""Readers of the collector's stored tables and text files, and the sinks
that write results."""
