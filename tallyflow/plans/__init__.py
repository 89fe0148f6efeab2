"""The named queries, one module per subject, each as a transform and as a function of (spark, tables_dir)."""
