"""Readers and writers for files and topics."""
