"""Readers and writers: raw tables, delimited text, JSON documents, seeds."""
