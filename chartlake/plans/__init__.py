"""Runnable jobs: each reads the tables under a root folder and returns a DataFrame.

Every job is a function of ``(spark, root)``; the SQL constants beside
some of them state the same result in plain SQL over the tables, and the
tests compare the two.
"""
