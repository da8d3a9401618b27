"""Named queries over a lake root.

Each query is a function ``(spark, root) -> DataFrame`` that reads the lake's
tables under ``root`` and applies the operators with the parameters a team
uses day to day. Where a query's result can be stated in plain SQL, the SQL sits
next to it as a ``*_SQL`` constant so tests can compare the two.
"""
