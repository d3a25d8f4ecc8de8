"""Read web archives (WARC, ISO 28500) and derive metadata and plain-text records from them."""

from playtally.llm.warc.derivatives import build_derivatives
from playtally.llm.warc.files import read_archives, write_records

__all__ = ["build_derivatives", "read_archives", "write_records"]
