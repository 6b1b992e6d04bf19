"""Shared column expressions, code lists and skew-safe ordered scans."""
