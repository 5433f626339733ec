"""Readers for landed tables and raw tab-separated drops."""
