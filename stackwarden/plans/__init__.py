"""Jobs that read tables from a directory, apply the library's operators and write output files.

A job is a function `(spark, data_dir, **options) -> DataFrame`. Common options:

- `out`: the output directory; defaults to a new directory under `spark.checkpoint.dir`.
- `as_of`: the reference timestamp for evaluating embargoes, policies and idle times.
- `layout`: whether the catalog uses the current or the legacy table layout.
- `strict`: fail when a lookup matches multiple rows instead of taking the minimum value.
- `log_files`: raw log files to search instead of the `log_line` table.
- `log_names`: site-specific overrides for the filename prefix of each log type.
"""
