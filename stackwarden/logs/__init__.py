"""Searches, traces and security analyses over server logs."""
