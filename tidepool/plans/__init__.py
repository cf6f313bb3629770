"""The lake's jobs, declared with the DataFrame API and Spark SQL.

Each module holds pure transformations (DataFrame in, DataFrame out) and job
functions ``*_job(spark, tables_dir)`` that read the delivered tables from
``tables_dir``, run the transformation, write what the job writes into a
fresh lake in the session's shared work folder, and return the result.
"""
