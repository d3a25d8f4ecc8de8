"""Skew-resistant DataFrame transformations that Spark does not provide."""
