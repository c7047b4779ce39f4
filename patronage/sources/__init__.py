"""Readers and writers: files, Spark catalog tables and JDBC tables."""
