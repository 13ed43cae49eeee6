"""Readers and writers: text lines with offsets, Avro, SequenceFile,
key-sorted tables, key/value text sinks and file listings."""
