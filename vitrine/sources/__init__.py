"""Readers and writers: table schemas, feed readers, snapshot and JSON sinks."""
