"""Readers for the raw and landed inputs."""
