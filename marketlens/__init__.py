"""marketlens: marketplace analytics on Spark.

Raw marketplace exports (orders, items, payments, reviews, customers, sellers,
products, geolocation and category translation) are landed as typed bronze
tables, cleaned and deduplicated into silver, published as a star schema
(gold) and analysed with DataFrame jobs built from Spark's own expressions.
"""

__all__ = ["schemas"]
