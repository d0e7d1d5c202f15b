"""Readers and writers: archives, delimited text, JSON, JDBC, dated snapshots, HTML cards."""
