"""Operators over observations, daily series and live snapshots."""
