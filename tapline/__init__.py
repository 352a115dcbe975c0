"""tapline: a PySpark sales model for a beverage distributor.

Raw sales workbooks, yearly brand goals and captured postal-code lookups go in;
a typed flat sales table, a star schema (calendar, customer, address, material,
brand and goal dimensions plus the sales fact) and the analytics built on it
come out.  Every job is a function from DataFrames to DataFrames; I/O sits at
the edges in ``tapline.sources`` and ``tapline.plans``.
"""

__version__ = "0.1.0"
