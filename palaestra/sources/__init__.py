"""Readers and writers for the club tables."""
