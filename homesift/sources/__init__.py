"""Readers and writers for any Hadoop-compatible storage. All reads use an explicit schema."""
