"""Column expressions composed entirely of Spark built-in functions.

They never raise on invalid input and do not depend on the session time zone or ANSI mode.
"""
