"""ledgerline: a Spark-native subscription-revenue warehouse.

Raw CRM exports (customers, subscriptions, payment attempts and a payment
correction feed) are cleaned, audited, modelled as a star schema and reported
on: payment outcomes per subscription, monthly recurring revenue (MRR),
cumulative customer lifetime value (LTV) and a family of revenue, retention,
data-quality and correction-feed reports.  Operators are
``DataFrame -> DataFrame`` transformations, lazy except where they cut lineage
with a checkpoint (alert numbering, entity resolution) or read one scalar
(the heavy-hitter threshold); only the jobs in ``ledgerline.plans`` and
``ledgerline.streaming`` write tables.
"""

__version__ = "0.1.0"
