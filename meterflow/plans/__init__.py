"""Query plans over the stored tables and the batch jobs that write outputs.

Each query function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; job functions take explicit input and output paths and write.
"""
