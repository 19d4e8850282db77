"""Sinks: catalog tables written safely, and dated CSV archives."""
