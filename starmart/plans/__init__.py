"""The HR and sales star schemas: their tables, and the jobs that build and maintain them.

Load functions take a ``Warehouse`` and an ``Erp``. Functions that take ``(spark, source)`` run an
end-to-end job on the ERP directory ``source`` and return the stored result. They use a temporary
warehouse unless given a ``location``.
"""
