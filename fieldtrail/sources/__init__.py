"""Readers and writers: input tables, topics, output tables, the archive and the stored graph."""
