"""Catalog reports, audits and suggestions."""
