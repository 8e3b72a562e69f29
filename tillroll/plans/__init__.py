"""Jobs: each reads the tables under a source folder and returns one DataFrame.

Every job is a function ``(spark, source_dir, **parameters)``; the defaults
are the parameters the job is normally run with.
"""
