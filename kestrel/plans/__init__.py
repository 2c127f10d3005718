"""Complete jobs over a folder of tables: ``job(spark, tables_dir, ...)``."""
