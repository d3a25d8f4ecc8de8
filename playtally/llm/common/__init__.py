"""Shared corpus operator utilities: tokenization, packed arrays, bundles, clustering and staging."""
