"""Reports on sales, products, customers and payments.

Each report is a DataFrame transformation, paired with a named query that loads its inputs from a raw zone or warehouse.
Window functions run only over aggregated rows, so partition sizes are bounded by the number of calendar periods.
"""
