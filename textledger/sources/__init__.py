"""Readers of line tables and text folders, and writers of ordered text output."""
