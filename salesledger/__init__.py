"""salesledger: an order-commission and customer-survey warehouse on Spark.

Raw order events, placements, commission rules, survey ratings, exchange
rates and partner assignments are staged, cleaned and turned into marts:
one commission row per order and Net Promoter Scores per month at every
level of a changing product hierarchy. Reports, reconciliations, data
quality checks and incremental upkeep are built from the same DataFrame
operators.

Layout:
    functions/   Column-level helpers (strict casts, JSON fields, keys, dates)
    operators/   Reusable DataFrame operators (joins, windows, sets,
                 aggregates, incremental upkeep, data-quality checks)
    sources/     Readers and writers (raw tables, CSV, JSON documents, seeds)
    plans/       Domain jobs: orders, commissions, ratings, partners,
                 rates, reports, reconciliations, checks, builds
    streaming/   Structured Streaming versions of the order jobs
    jobs.py      One function per named job, taking (spark, raw_dir)
"""

__version__ = "0.1.0"
