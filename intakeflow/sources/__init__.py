"""Readers: the landing folder, the intake tables and notification bodies."""
