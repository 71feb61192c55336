"""Readers and writers: table folders, CSV application batches, JSON payloads, binary files, JDBC."""
