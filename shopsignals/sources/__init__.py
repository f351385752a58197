"""Readers for the shop's stored tables, log files and live feeds."""
