"""Warehouse queries. Each takes a SparkSession and the warehouse location."""
