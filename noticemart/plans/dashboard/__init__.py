"""The daily dashboard marts, by title, site, provider and country."""
