"""Readers and writers. Paths may be on any file system that the cluster can reach."""
