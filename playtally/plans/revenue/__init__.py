"""Bookings and ad revenue at a finer grain than the KPI cards.

As on the cards, rows are not deduplicated before summing.
"""
