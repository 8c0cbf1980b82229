"""Readers and writers: table folders, purchase CSV lines, the geo file, JDBC and CSV report sinks."""
