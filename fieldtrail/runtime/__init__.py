"""Shared runtime utilities: settings, file system access, scratch tables and concurrency."""
