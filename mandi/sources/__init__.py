"""Readers for the order export, the catalog feed and the warehouse tables."""
