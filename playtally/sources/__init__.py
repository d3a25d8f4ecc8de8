"""Warehouse readers, declared schemas and conformed views shared across jobs."""
