"""Scalar SQL expression builders for text, amounts, dates, identifiers, HTML, XML and CSV.

Each function takes Spark SQL expressions and returns a new one that uses only built-in functions::

    rows.selectExpr(f"{money.parse_currency_amount('valor')} AS amount")

Expressions are SQL strings so that they can nest inside ``transform`` and ``filter`` lambdas, and so that a plan with
hundreds of them needs only a few JVM calls. Wrap one in ``pyspark.sql.functions.expr`` to get a ``Column``.
"""
