"""Readers for the log archive, its typed request table and its side inputs."""
