"""The checker's jobs and reports; each job takes ``(spark, root)``.

``root`` is the location of the warehouse link: the folder that holds the
business tables, the registry and the log.
"""
