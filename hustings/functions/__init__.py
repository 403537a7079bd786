"""Column-level building blocks. Every function maps Columns to a Column."""
