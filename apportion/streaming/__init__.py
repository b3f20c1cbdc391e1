"""Continuously maintained tables fed by arriving report rows."""
