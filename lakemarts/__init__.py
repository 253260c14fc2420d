"""Reporting marts over an order-and-supply data lake, built on Spark DataFrames.

The package turns the eight raw tables of a lake (region, nation, supplier, part,
partsupp, customer, orders, lineitem) into five aggregate reports and publishes each as
a typed catalog table:

* ``lineitems`` - one row per order: line count, value, discount, tax, delivery time and
  return-flag mix;
* ``orders`` - per month, customer nation and priority: order count, price statistics
  and status mix;
* ``customers`` - per region, nation and market segment: customer count and balance
  profile;
* ``suppliers`` - per region and nation: supplier count and balance profile;
* ``parts`` - per supplier nation, part type and container: part count, size, list price
  and supply cost profiles.

Layout:

* :mod:`lakemarts.functions` - column builders (category
  counts, month keys, day differences);
* :mod:`lakemarts.operators` - left lookups, grouped
  aggregations and medians that keep skewed keys cheap;
* :mod:`lakemarts.sources` - lake reads and writes, catalog publication, input checks;
* :mod:`lakemarts.plans` - the reports, the marts and the runnable jobs.

Everything is a lazy DataFrame until a sink runs; nothing collects table data to the
driver.
"""

__all__ = ["functions", "operators", "sources", "plans"]
