"""Jobs and query functions of ``(spark, data_dir)``, and the SQL statements of their results."""
