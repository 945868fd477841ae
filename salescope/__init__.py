"""salescope: sales-pipeline and product-usage analytics on Spark.

Raw CRM exports (companies, deals, contacts) and a backend product-event log
are staged, enriched and turned into customer, contract-value, funnel,
win-rate and cohort-retention marts, plus data-quality audits, activity
reports, streaming jobs and simple predictive models. Every job is a plain
DataFrame plan that Spark optimises and distributes.
"""

__version__ = "0.1.0"
