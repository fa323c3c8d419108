"""Readers for landed tables and raw payload files."""

from fxlake.sources.tables import read_table
from fxlake.sources.text import scan_payload_files, scan_payload_lines

__all__ = ["read_table", "scan_payload_lines", "scan_payload_files"]
