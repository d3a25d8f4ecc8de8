"""Compressed token ID files for model training, with block-level random access."""

from playtally.llm.token_files.files import read_token_files, write_token_files
from playtally.llm.token_files.tokenizing import tokenize

__all__ = ["read_token_files", "tokenize", "write_token_files"]
