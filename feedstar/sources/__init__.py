"""Readers for landed feeds, saved page responses and the live paged service."""
