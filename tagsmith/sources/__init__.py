"""Readers and writers: table snapshots, versioned folders, document indexes and JDBC."""
