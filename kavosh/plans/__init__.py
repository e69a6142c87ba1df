"""Runnable jobs: each reads the landed tables under a root folder and
returns the job's result as a DataFrame (``job(spark, root)``)."""
