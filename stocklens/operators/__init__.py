"""Analyses and checks over the typed tables, one function per question."""
