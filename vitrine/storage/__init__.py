"""Data storage: scratch tables, persistent tables and the layered warehouse."""
