"""Keeping export records current while sources arrive as streams."""
