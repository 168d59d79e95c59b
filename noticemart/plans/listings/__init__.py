"""Row-level listings of matches, links and titles."""
