"""Jobs built from the operators: staging, marts, analyses, ingestion and checks.

Each job module offers DataFrame-level functions (inputs in, result out) and, for
running against a folder of stored tables, functions of ``(spark, data_dir)``.
"""
