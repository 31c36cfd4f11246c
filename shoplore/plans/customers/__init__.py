"""Customer analytics: segmentation, lifetime value and churn.

A *customer* is an order-side `customer_id`, usually generated per order. A *person* is a `customer_unique_id`
and may map to many customer ids.
"""
