"""stocklens: inventory and supplier analytics on Spark DataFrames.

The library turns six tables (categories, suppliers, warehouses, products,
purchase_orders, sales_orders) into answers about which products matter,
where stockouts lose sales, which suppliers are reliable and where operations
should look first. Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans it and the
work scales out with the cluster.
"""

__version__ = "0.1.0"
