"""Approximate metrics from small mergeable sketches, for when exact results are not required.

User IDs are not shuffled: each task emits only one bounded-size sketch per group.
"""
