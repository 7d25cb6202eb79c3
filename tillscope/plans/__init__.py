"""Named jobs: each reads a folder of tables and runs one operator.

Every job has the signature ``job(spark, folder) -> DataFrame``; the result
is lazy, so the caller chooses whether to collect, count or write it.
"""
