"""Batch jobs that combine operators with stored inputs and outputs."""
