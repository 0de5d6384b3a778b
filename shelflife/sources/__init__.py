"""Inputs: stored snapshots, config documents, live directory listings and the live catalog."""
