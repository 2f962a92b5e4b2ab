"""shopwright: an e-commerce warehouse built from Spark DataFrame operations.

The package loads a shop's transactional tables, enforces their keys and
constraints while setting rejected rows aside, audits and repairs data
quality, builds staging views, sales marts and a star schema with slowly
changing dimensions, and answers revenue, product, customer and geography
questions. Every step is a function from DataFrames to a DataFrame, so
Catalyst sees whole plans and Spark distributes all of the work.
"""

__version__ = "0.1.0"
