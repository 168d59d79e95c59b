"""The monthly and trailing-year league tables, and the cubes they are built from."""
