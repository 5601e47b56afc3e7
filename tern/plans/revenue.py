"""Revenue analyses of rental payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.functions import flexible_timestamp
from tern.operators.relational import running_sums, top_k


def exact_sum(amount: str) -> Column:
    """A sum of money that does not depend on the order of the rows."""
    return F.sum(F.col(amount).cast("decimal(28,8)")).cast("double")


def _dated(payments: DataFrame) -> DataFrame:
    return payments.withColumn("__paid_at", flexible_timestamp("payment_date"))


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Revenue per month number, all years merged, highest first; unparsed dates form a NULL month."""
    return _dated(payments).groupBy(F.month("__paid_at").alias("month")).agg(
        exact_sum("amount").alias("revenue")
    ).orderBy(F.desc("revenue"))


def revenue_by_year_month(payments: DataFrame) -> DataFrame:
    """Revenue and payment count per calendar year and month."""
    return _dated(payments).groupBy(F.year("__paid_at").alias("year"), F.month("__paid_at").alias("month")).agg(
        exact_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")
    )


def top_customers_by_revenue(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers who paid the most, ties by customer id."""
    paid = payments.groupBy("customer_id").agg(exact_sum("amount").alias("paid"))
    return top_k(paid, [F.desc("paid"), F.asc("customer_id")], k)


def payments_ledger(payments: DataFrame, path: str) -> DataFrame:
    """Each payment once in time order, undated ones last, with its position and the running totals so far.

    Amounts are rounded to cents.  The rows are kept under ``path`` while totals are added up.
    """
    ledger = payments_dedup(payments).select(
        "payment_id", "customer_id", flexible_timestamp("payment_date").cast("timestamp").alias("paid_at"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )
    sums = {"position": (F.lit(1), []), "customer_total": (F.col("amount"), ["customer_id"]), "business_total": (F.col("amount"), [])}
    totals = running_sums(ledger, [F.col("paid_at").asc_nulls_last(), F.col("payment_id").asc()], sums, path)
    return totals.select(
        "position", "payment_id", "customer_id", "paid_at", "amount", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("customer_total", "business_total")]
    )


def payments_dedup(payments: DataFrame) -> DataFrame:
    """Each payment once.  Rows sharing a payment id are full copies, so keying on the id is enough."""
    return payments.dropDuplicates(["payment_id"])


# Reference SQL (DuckDB) of the analyses above.

PAID_AT_SQL = """
SELECT *, CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?')
               THEN TRY_CAST(payment_date AS TIMESTAMP) END AS paid_at
FROM payments
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(month(paid_at) AS INTEGER) AS month, SUM(amount) AS revenue FROM ({PAID_AT_SQL})
GROUP BY 1 ORDER BY revenue DESC
"""

REVENUE_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
       SUM(amount) AS revenue, COUNT(*) AS payments
FROM ({PAID_AT_SQL}) GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY paid DESC, customer_id) AS INTEGER) AS rank, customer_id, paid
FROM (SELECT customer_id, SUM(amount) AS paid FROM payments GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""

PAYMENTS_DEDUP_SQL = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payments
"""

PAYMENTS_LEDGER_SQL = """
WITH p AS (
    SELECT DISTINCT payment_id, customer_id, CAST(ROUND(amount, 2) AS DECIMAL(18, 2)) AS amount,
           CASE WHEN regexp_matches(payment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?$')
                THEN TRY_CAST(payment_date AS TIMESTAMP) END AS paid_at
    FROM payments)
SELECT ROW_NUMBER() OVER w AS position, payment_id, customer_id, paid_at, amount,
       CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY paid_at NULLS LAST, payment_id) AS DECIMAL(18, 2)) AS customer_total,
       CAST(SUM(amount) OVER w AS DECIMAL(18, 2)) AS business_total
FROM p WINDOW w AS (ORDER BY paid_at NULLS LAST, payment_id)
"""
