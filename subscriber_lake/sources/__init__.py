"""Readers and writers: warehouse folders, delivered CSV files, JDBC."""
