"""Generic DataFrame operators with no repository-specific logic."""
