"""Writers: limited-file CSV, the lookup file, sparse LIBSVM, merging, compaction, concatenation."""
