"""Jobs and named queries over a panel folder.

Each query function takes ``(spark, folder)``, where ``folder`` holds the
panel's Parquet tables, and returns a lazy DataFrame (jobs that must write
tables or fit models run those steps before returning).
"""
