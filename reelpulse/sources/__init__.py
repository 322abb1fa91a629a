"""Readers and writers: message exports, the friend graph, side tables, sinks."""
