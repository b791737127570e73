"""Batch transformations. ``logs`` is always a DataFrame with the columns of `LOG_SCHEMA`.

They are designed for skewed logs, where one host, URL or minute accounts for a third of all rows.
The ``ranking``, ``ordered``, ``percentiles``, ``series``, ``joins`` and ``graphs`` modules provide
the primitives that spread such hot keys across tasks; the others implement the log analyses.
"""
