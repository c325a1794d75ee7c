"""Readers and writers: exports, stored tables and relational databases."""
