"""Readers and writers: survey CSV uploads and stored models."""
