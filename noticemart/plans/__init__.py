"""Report definitions, with one package per subject area.

In each package, `jobs` contains the entry points. They take `(spark, data_dir)`, plus `output_dir` if they write or
export data. The report logic is implemented as DataFrame transformations in sibling modules. Each `.sql` file is a
DuckDB reference query for the result of the same name under the default settings; the tests compare the two.
"""
