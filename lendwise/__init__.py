"""lendwise: lending-library analytics and circulation jobs on Spark.

Reports, dashboard datasets, bulk circulation operators and change-feed rules, each written as
DataFrame transformations over the library tables (see ``sources.tables.Library``).
"""
