"""Readers and writers for the data lake layers. All paths accept any Hadoop file system URI."""
