"""Generic DataFrame operators used to build the reports. They contain no enforcement-specific logic."""
