"""Readers and writers for the data lake, stored tables and relational databases."""
