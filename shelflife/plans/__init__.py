"""Compute cutoffs, expired units and the delete manifest from policies and inventories, without deleting data."""
