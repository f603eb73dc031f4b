"""Reports for repository maintainers and pipeline operators."""
