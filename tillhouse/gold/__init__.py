"""Gold layer: reports on sales, products, customers and payments.

Report functions expect the latest record per id, so a run of multiple reports deduplicates each
table only once. Sums ignore nulls and apply no currency conversion, regardless of currency code.
"""
