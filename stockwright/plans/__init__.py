"""Read-only queries over a directory of extracts.

Each query takes ``(spark, data_dir)``, reads only the sources it needs and passes them to the
operators. See the operator docstrings for metric definitions.
"""
