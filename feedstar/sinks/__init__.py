"""Snapshot writes and atomic, versioned publishing of gold tables."""
