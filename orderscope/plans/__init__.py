"""Jobs over a folder of order tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs, applies
an operator with the deployment's default parameters and returns the
result DataFrame.  Multi-step jobs that write results (reports, exports,
feed loads) also live here.
"""
