"""Readers: raw catalogs, stored tables, strict CSV, LIBSVM and numbered text lines."""
