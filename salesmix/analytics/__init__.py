"""Analytics built on the stages of the attribution pipeline.

Windows are partitioned by time series (a SKU or a brand in one marketplace) after aggregation to
daily or monthly grain, so partition size is bounded by the date range. Rankings and totals across
the SKUs of a group use `salesmix.operators.skew`.
"""
