"""Monthly reports on how sites respond to notices."""
