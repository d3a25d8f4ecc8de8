"""Engagement metrics: active users, play frequency and retention."""
