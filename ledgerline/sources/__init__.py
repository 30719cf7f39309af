"""Readers for the CRM export files and the catalog tables they load into."""

from ledgerline.sources.exports import RawExports, read_export, read_exports

__all__ = ["RawExports", "read_export", "read_exports"]
