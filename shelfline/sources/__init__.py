"""Readers and writers: raw tables, landing CSV files, message sources."""
