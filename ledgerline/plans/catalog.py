"""The report views in SQL, for a catalog database that outlives the session.

They read the saved star schema of the same database.  ``{db}`` names it and ``{as_of}``
is the reporting date, for subscriptions that are still open.
"""

MRR_BY_MONTH = """
SELECT report_month, date_format(report_month, 'yyyy-MM') AS month_label, CAST(sum(monthly_revenue) AS DECIMAL(38,9)) AS mrr
FROM (
    SELECT monthly_revenue, trunc(start_date, 'MM') AS first, trunc(coalesce(end_date, DATE '{as_of}'), 'MM') AS last
    FROM {db}.fact_subscriptions
    WHERE sub_id IN (SELECT sub_id FROM {db}.fact_transactions WHERE status = 'Success')
) AS paid
LATERAL VIEW explode(CASE WHEN first <= last THEN sequence(first, last, INTERVAL 1 MONTH) END) AS report_month
GROUP BY report_month
"""

CUMULATIVE_LTV_BY_CUSTOMER = """
WITH payments AS (
    SELECT sub_id, customer_id, trunc(tx_date, 'MM') AS spend_month, count(*) AS payments
    FROM {db}.fact_transactions WHERE status = 'Success' GROUP BY ALL
),
revenue AS (SELECT sub_id, sum(monthly_revenue) AS revenue FROM {db}.fact_subscriptions GROUP BY sub_id),
names AS (SELECT customer_id, company_name, count(*) AS copies FROM {db}.dim_customers GROUP BY ALL),
monthly AS (
    SELECT p.customer_id, company_name, spend_month,
           CAST(sum(CAST(revenue AS DECIMAL(27,9)) * CAST(payments * copies AS DECIMAL(10,0))) AS DECIMAL(38,9)) AS revenue_this_month
    FROM payments p JOIN revenue r ON p.sub_id = r.sub_id JOIN names n ON p.customer_id = n.customer_id GROUP BY ALL
)
SELECT customer_id, company_name, spend_month, date_format(spend_month, 'yyyy-MM') AS month_label, revenue_this_month,
       CAST(sum(revenue_this_month) OVER (
           PARTITION BY customer_id ORDER BY spend_month NULLS FIRST, company_name NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS DECIMAL(38,9)) AS cumulative_ltv
FROM monthly
"""

VIEWS = {"mrr_by_month": MRR_BY_MONTH, "cumulative_ltv_by_customer": CUMULATIVE_LTV_BY_CUSTOMER}
