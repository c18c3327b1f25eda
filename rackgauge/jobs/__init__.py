"""Batch jobs for the lake and topics: loading, reporting, serving and maintenance."""
