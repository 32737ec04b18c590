"""Shared runtime utilities for Spark jobs: sessions, file system access and scratch space."""
